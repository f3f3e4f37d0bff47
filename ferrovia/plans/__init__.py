"""The jobs: each public function of the form ``name(spark, base_dir)`` reads the
snapshot tables under ``base_dir`` and returns one result table."""
