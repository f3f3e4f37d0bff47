"""Point-of-interest JSON-LD documents: reading and flattening.

Each document is one JSON object. Parsing uses Spark's VARIANT type
(``try_parse_json``), so a malformed document becomes NULL instead of failing
the job, and fields are pulled out with ``try_variant_get`` on JSON paths.
All of that runs in the JVM. Python only reads files from a delivered folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

FLAT_COLUMNS = ["id", "identifier", "type", "comment_fr", "label_fr", "contact_email",
                "contact_telephone", "address_locality", "address_postalcode",
                "address_streetaddress", "department_fr", "region_fr", "latitude", "longitude",
                "lastupdate", "lastupdatedatatourisme", "source_file"]

_LOCATED = '$.isLocatedAt[0]'
_ADDRESS = _LOCATED + '["schema:address"][0]'
_DEPARTMENT = _ADDRESS + '.hasAddressCity.isPartOfDepartment'
_CONTACT = '$.hasContact[0]'


def _get(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def _as_list(v: Column, path: str) -> Column:
    """The value at ``path`` as a list of texts; NULL when it is not a list."""
    return _get(v, path, "array<string>")


def _joined(v: Column, path: str) -> Column:
    """A list joined with '; '; a lone scalar counts as a one-item list."""
    items = _as_list(v, path)
    return F.when(items.isNotNull(), F.array_join(items, "; ")).otherwise(_get(v, path))


def _first(v: Column, path: str) -> Column:
    """First item of a list, or the value itself when it is a lone scalar."""
    return F.when(_as_list(v, path).isNotNull(), _get(v, path + "[0]")).otherwise(_get(v, path))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed object, NULL when rejected) and ``_parsed`` (bool).

    A document is rejected when it is not valid JSON, is empty, or its root is
    not an object.
    """
    v = F.try_parse_json(F.col("content"))
    out = docs.withColumn("_doc", v)
    # Valid JSON whose first non-blank character is "{" has an object root.
    parsed = F.col("_doc").isNotNull() & F.col("content").rlike(r"^\s*\{")
    return out.withColumn("_parsed", F.coalesce(parsed, F.lit(False)))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Parsed documents to the seventeen flat text columns (rejected ones dropped)."""
    return flatten_parsed(parse_documents(docs))


def flatten_parsed(parsed: DataFrame) -> DataFrame:
    """Flatten the output of ``parse_documents``, keeping only parsed documents."""
    return flatten_all(parsed.filter(F.col("_parsed")))


def flatten_all(parsed: DataFrame) -> DataFrame:
    """Flatten every row of ``parse_documents``' output; a document that is no object has no values of its own."""
    docs_columns = [c for c in parsed.columns if c not in ("_doc", "_parsed")]
    v = F.col("_doc")
    has_contact = _get(v, _CONTACT, "variant").isNotNull()
    street_list = _as_list(v, _ADDRESS + '["schema:streetAddress"]')
    street = F.when(street_list.isNotNull(),
                    F.when(F.size(street_list) > 0, F.array_join(street_list, "; "))) \
              .otherwise(_get(v, _ADDRESS + '["schema:streetAddress"]'))
    extra = [c for c in docs_columns if c not in ("content", "source_file")]
    return parsed.select(
        _get(v, '$["@id"]').alias("id"),
        _get(v, '$["dc:identifier"]').alias("identifier"),
        F.coalesce(_joined(v, '$["@type"]'), F.lit("")).alias("type"),
        _first(v, '$["rdfs:comment"].fr').alias("comment_fr"),
        _first(v, '$["rdfs:label"].fr').alias("label_fr"),
        F.when(has_contact, F.coalesce(_joined(v, _CONTACT + '["schema:email"]'), F.lit("")))
         .alias("contact_email"),
        F.when(has_contact, F.coalesce(_joined(v, _CONTACT + '["schema:telephone"]'), F.lit("")))
         .alias("contact_telephone"),
        _get(v, _ADDRESS + '["schema:addressLocality"]').alias("address_locality"),
        _get(v, _ADDRESS + '["schema:postalCode"]').alias("address_postalcode"),
        street.alias("address_streetaddress"),
        _first(v, _DEPARTMENT + '["rdfs:label"].fr').alias("department_fr"),
        _first(v, _DEPARTMENT + '.isPartOfRegion["rdfs:label"].fr').alias("region_fr"),
        _get(v, _LOCATED + '["schema:geo"]["schema:latitude"]').alias("latitude"),
        _get(v, _LOCATED + '["schema:geo"]["schema:longitude"]').alias("longitude"),
        _get(v, '$.lastUpdate').alias("lastupdate"),
        _get(v, '$.lastUpdateDatatourisme').alias("lastupdatedatatourisme"),
        F.col("source_file"),
        *extra)


def load_counts(docs: DataFrame) -> DataFrame:
    """One row: documents seen, parsed and rejected."""
    parsed = parse_documents(docs)
    return parsed.agg(F.count(F.lit(1)).alias("files"),
                      F.count_if(F.col("_parsed")).alias("parsed")).select(
        "files", "parsed", (F.col("files") - F.col("parsed")).alias("rejected"))


def _open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _listing_units(folder: str, wanted: int) -> list[tuple[str, bool]]:
    """Folders to list in tasks, each alone or with all below it; together they hold every file once."""
    storage, root = _open_storage(folder)
    alone, whole = [], [root.rstrip("/")]
    while whole and len(whole) < wanted:
        below = [info.path for path in whole for info in storage.get_file_info(fs.FileSelector(path))
                 if info.type == fs.FileType.Directory]
        alone, whole = alone + whole, below
    return [(path, False) for path in alone] + [(path, True) for path in whole]


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``.json`` file at any depth: ``source_file`` (path below ``folder``), ``content``, ``modified_at``.

    Tasks list the subfolders and read the files through Arrow's file systems (local, S3, GCS, HDFS), as Spark's own
    readers pass over names that start with ``_`` or ``.``. Bytes that are not UTF-8 become replacement characters.
    A missing folder is an error.
    """
    parallel = spark.sparkContext.defaultParallelism

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = _open_storage(folder)
        for batch in batches:
            for unit in batch.to_pylist():
                found = [(info.path, info.mtime) for info in
                         storage.get_file_info(fs.FileSelector(unit["path"], recursive=unit["below"]))
                         if info.type == fs.FileType.File and info.base_name.endswith(".json")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path for path, _ in found], pa.string()),
                     pa.array([changed for _, changed in found], pa.timestamp("us", "UTC"))],
                    names=["path", "modified_at"])

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _open_storage(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                paths, texts = part.column("path").to_pylist(), []
                for path in paths:
                    with storage.open_input_stream(path) as file:
                        texts.append(file.read().decode("utf-8", "replace"))
                below = [path[len(root.rstrip("/")) + 1:] for path in paths]
                yield pa.RecordBatch.from_arrays([pa.array(below), pa.array(texts), part.column("modified_at")],
                                                 names=["source_file", "content", "modified_at"])

    units = spark.createDataFrame(_listing_units(folder, parallel), "path string, below boolean").repartition(parallel)
    files = units.mapInArrow(list_files, "path string, modified_at timestamp").repartition(parallel)
    return files.mapInArrow(read_files, "source_file string, content string, modified_at timestamp")
