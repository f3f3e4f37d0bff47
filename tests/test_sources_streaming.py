"""Round trips through files: GTFS archives, the factor CSV, snapshots, streaming restarts."""

from __future__ import annotations

import json
import os
import zipfile

from ferrovia.sources.factor_csv import FACTOR_HEADERS, read_factor_csv
from ferrovia.sources.gtfs_archive import read_gtfs_archive
from ferrovia.sources.poi_documents import read_document_files
from ferrovia.streaming.poi_stream import batch_counts, ingest_until_drained, start_ingest


def test_gtfs_archive_round_trip(spark, scratch):
    # A made-up two-member feed.
    path = os.path.join(scratch, "feed.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("gtfs/stops.txt", 'stop_id,stop_name,stop_lat,extra\nA,"Gare, Nord",48.8,x\nB,,49.1,y\n')
        z.writestr("gtfs/routes.txt", "route_id\nR1\n")
    cols = ["stop_id", "stop_name", "stop_lat", "stop_lon"]
    rows = sorted(tuple(r)[:4] for r in read_gtfs_archive(spark, path, "stops.txt", cols).collect())
    assert rows == [("A", "Gare, Nord", "48.8", None), ("B", None, "49.1", None)]
    assert read_gtfs_archive(spark, path, "trips.txt", ["trip_id"]).count() == 0


def test_factor_csv_round_trip(spark, scratch):
    # A made-up one-row extract of the factor base, in its published encoding.
    path = os.path.join(scratch, "factors.csv")
    headers = list(FACTOR_HEADERS)
    line = ["43256", "Elément", "Valide", "Train", "", "", "c", "kgCO2e/passager.km", 'Etude "A"; B', "2024", "0,00293"]
    with open(path, "w", encoding="latin-1") as f:
        f.write(";".join(f'"{h}"' for h in headers) + "\n")
        f.write(";".join('"' + v.replace('"', '""') + '"' for v in line) + "\n")
    row = read_factor_csv(spark, path).first()
    assert row.element_id == "43256" and row.type_ligne == "Elément" and row.attribut_fr == ""
    assert row.source == 'Etude "A"; B' and row.valeur_totale == "0,00293"


def test_document_folder_reader(spark, scratch):
    folder = os.path.join(scratch, "docs", "a")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.json"), "w") as f:
        json.dump({"@id": "poi:1"}, f)
    with open(os.path.join(folder, "two.txt"), "w") as f:
        f.write("not a document")
    rows = read_document_files(spark, os.path.join(scratch, "docs")).collect()
    assert len(rows) == 1 and rows[0].source_file.endswith("one.json")


def _deliver(spark, landing, rows):
    spark.createDataFrame(rows, "source_file string, content string, modified_at timestamp") \
         .coalesce(1).write.mode("append").parquet(landing)


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    import datetime as dt
    landing, bronze, ckpt = (os.path.join(scratch, x) for x in ("landing", "bronze", "ckpt"))
    t = dt.datetime(2026, 1, 1)
    # Made-up documents, one of them truncated.
    _deliver(spark, landing, [("a.json", json.dumps({"@id": "poi:a"}), t), ("b.json", '{"@id": ', t)])
    first = ingest_until_drained(spark, landing, bronze, ckpt)
    assert sorted(r.source_file for r in first.collect()) == ["a.json"]
    _deliver(spark, landing, [("c.json", json.dumps({"@id": "poi:c"}), t)])
    query = start_ingest(spark, landing, bronze, ckpt)
    query.awaitTermination()
    final = ingest_until_drained(spark, landing, bronze, ckpt)
    assert sorted(r.source_file for r in final.collect()) == ["a.json", "c.json"]
    assert query.exception() is None
    # Made-up rejects: an empty file and a list, each in a batch of its own.
    _deliver(spark, landing, [("d.json", "", t), ("e.json", json.dumps({"@id": "poi:e"}), t)])
    _deliver(spark, landing, [("f.json", '[{"@id": "poi:f"}]', t)])
    final = ingest_until_drained(spark, landing, bronze, ckpt)
    assert sorted((r.source_file, r.id) for r in final.collect()) == [(f"{k}.json", f"poi:{k}") for k in "ace"]
    counts = batch_counts(spark, bronze).orderBy("loaded_at").collect()
    assert [(r.files, r.rejected) for r in counts] == [(2, 1), (1, 0), (2, 1), (1, 1)]
