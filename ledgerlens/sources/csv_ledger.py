"""Read a folder of ledger CSV files whose headers and encodings vary.

Spark binds CSV columns by position, so each file's own header is read first; of a large
file, only the beginning is touched for that. Files are then scanned together with all others
that have as many columns, and each value goes to the column its file's header names.
Headers nobody listed become further columns, and a column a file lacks is NULL. Quoted
commas, doubled quotes and line breaks stay inside one value (``multiLine``), values are
not trimmed, and a UTF-8 byte-order mark is dropped.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import checkpointed

# Published header names and the raw-table columns they load into.
HEADER_COLUMNS = {
    "Date of Payment": "payment_date",
    "Supplier": "supplier",
    "Expense Type": "expense_type",
    "Expense Area": "expense_area",
    "Supplier Type": "supplier_type",
    "Supplier Post Code": "supplier_post_code",
    "Amount": "amount",
    "Transaction Number": "transaction_number",
    "Description": "description",
    "Invoice Number": "invoice_number",
    "Programme Code": "programme_code",
    "Programme Name": "programme_name",
    "Cost Centre Code": "cost_centre_code",
    "Cost Centre Name": "cost_centre_name",
    "NAC Code": "nac_code",
    "NAC Name": "nac_name",
    "Directorate": "directorate",
    "Purchase Order Number": "purchase_order_number",
    "VAT Number": "vat_number",
}
RAW_COLUMNS = tuple(HEADER_COLUMNS.values())

# Every file is parsed as ISO-8859-1, which keeps all bytes apart, as commas, quotes and line
# ends are the same bytes in all these encodings. Values are then read in the file's own one.
_UTF_8 = ("utf-8", "utf-8-sig")
_WINDOWS_1252 = ("windows-1252", "cp1252")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
ENCODINGS = ("latin-1", "iso-8859-1", *_UTF_8, *_WINDOWS_1252)


def _c1_to_windows_1252() -> tuple[str, str]:
    """Bytes 0x80-0x9F read as ISO-8859-1 and the letters Windows-1252 means by them."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_C1_SRC, _C1_DST = _c1_to_windows_1252()


def _strip_scheme(path: str) -> str:
    return path.split("://", 1)[-1] if "://" in path else path.removeprefix("file:")


def _rel_expr(base: str, uri: str = "_metadata.file_path") -> str:
    """SQL giving a row's file path relative to ``base``, decoded."""
    plain = _strip_scheme(base).rstrip("/")
    quoted = plain.replace("\\", "\\\\").replace("'", "\\'")
    # Percent-decode the URI without turning '+' into a space.
    decoded = f"url_decode(replace({uri}, '+', '%2B'))"
    return (f"substring(regexp_replace({decoded}, '^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?', ''), "
            f"length('{quoted}') + 2)")


def _decoded(value: Column, encoding: Column) -> Column:
    """A value parsed as ISO-8859-1, read in its file's own encoding."""
    return (F.when(F.octet_length(value) == F.length(value), value)
             .when(encoding.isin(*_UTF_8), F.decode(F.encode(value, "ISO-8859-1"), "UTF-8"))
             .when(encoding.isin(*_WINDOWS_1252), F.translate(value, _C1_SRC, _C1_DST))
             .otherwise(value))


_HEADERS = pa.schema([("uri", pa.string()), ("names", pa.list_(pa.string()))])


def _first_record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The header of the file whose beginning a task reads; the rest of the file is left unread."""
    rows = chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in ("uri", "start", "line"))) for batch in batches)
    for uri, start, line in rows:
        if start:
            return
        first = line.removeprefix(_BYTE_ORDER_MARK)
        # A quoted name may go on over the next lines.
        text = (part.decode("latin-1") + "\n" for part in chain([first], (later for *_, later in rows)))
        yield pa.RecordBatch.from_pydict({"uri": [uri], "names": [next(csv.reader(text), [])]}, _HEADERS)
        return


def _first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The headers of files of which each row holds the beginning."""
    for batch in batches:
        texts = (io.TextIOWrapper(io.BytesIO(start.as_py().removeprefix(_BYTE_ORDER_MARK)), "latin-1")
                 for start in batch.column("beginning"))
        yield pa.RecordBatch.from_pydict({"uri": batch.column("uri").to_pylist(),
                                          "names": [next(csv.reader(text), []) for text in texts]}, _HEADERS)


def read_headers(spark: SparkSession, root: str, file_glob: str = "*", small: int = 8 << 20) -> DataFrame:
    """(file_path, names, uri): the header of every file under ``root`` that is not empty.

    Files of up to ``small`` bytes share tasks, as starting a task for each would take far
    longer than reading them. Larger ones get tasks of their own, which stop after the
    header. Names are still as parsed in ISO-8859-1.
    """
    setting, split = "spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"
    under = {"recursiveFileLookup": "true", "pathGlobFilter": file_glob}
    uri = F.col("_metadata.file_path").alias("uri")
    files = spark.read.format("binaryFile").options(**under).load(root).where("length > 0")
    first_line = F.substring_index(F.col("content").cast("string"), "\n", 1)
    # Only a quoted name can go on over the next lines.
    beginning = F.when(first_line.contains('"'), F.col("content")).otherwise(first_line.cast("binary"))
    headers = checkpointed(files.where(F.col("length") <= small).select(uri, beginning.alias("beginning"))
                                .mapInArrow(_first_records, "uri string, names array<string>"))
    if not files.where(F.col("length") > small).select("path").isEmpty():
        before = spark.conf.get(setting)
        # Spark packs files into one task until their sizes and opening costs fill a split.
        spark.conf.set(setting, spark.conf.get(split))
        try:
            lines = (spark.read.options(**under).text(root).where(F.col("_metadata.file_size") > small)
                          .select(uri, F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line")))
            headers = headers.unionByName(checkpointed(lines.mapInArrow(_first_record, "uri string, names array<string>")))
        finally:
            spark.conf.set(setting, before)
    found, expected = headers.count(), files.select("path").count()
    if found != expected:
        raise RuntimeError(f"headers of {found} files were read, but {root} holds {expected} files")
    return headers.select(F.expr(_rel_expr(root, "uri")).alias("file_path"), "names", "uri")


def _column_names(names: Column, encoding: Column) -> Column:
    """Raw-table columns for the names of one header.

    A listed header has its own column. Any other is lower-cased, with each run of other
    characters than letters and digits made one '_'; a blank one is 'unnamed'. A name that
    comes again in the same header gets its place added, so that no column is lost.
    """
    listed = F.create_map(*[F.lit(x) for pair in HEADER_COLUMNS.items() for x in pair])

    def column(name: Column) -> Column:
        plain = F.trim(_decoded(name, encoding))
        made = F.regexp_replace(F.lower(plain), r"[^\p{L}\p{Nd}]+", "_")
        return F.coalesce(listed[plain], F.when(made == "", "unnamed").otherwise(made))

    columns = F.transform(names, column)
    again = lambda c, i: F.array_position(columns, c) <= i
    return F.transform(columns, lambda c, i: F.when(again(c, i), F.concat_ws("_", c, i + 1)).otherwise(c))


@contextmanager
def _files_per_listing_task(spark: SparkSession, files: int, each: int = 100) -> Iterator[None]:
    """Let tasks look up ``each`` files of a list of paths; by default, Spark starts a task for every file."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), max(spark.sparkContext.defaultParallelism, files // each))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_ledger_csvs(spark: SparkSession, root: str, manifest: DataFrame,
                     source_col: str = "filename", line_numbers: bool = False) -> DataFrame:
    """All files of ``manifest`` (file_path relative to ``root``, encoding) as one raw
    table tagged with each row's relative path.

    Every listed raw column is present, in table order, then every unlisted one found in
    any file, in the order in which they stand in the files; a column missing from a
    file's header is NULL on its rows. Header-only files give no rows. A line with more or
    fewer values than its header stops the load, as does an unknown encoding or a file
    that is not there. With ``line_numbers``, ``line_no`` numbers each file's data lines
    from 1.
    """
    base = root.rstrip("/")
    encoding = F.lower("encoding")
    wanted = manifest.select("file_path", F.when(encoding.isin(*ENCODINGS), encoding).otherwise(
        F.raise_error(F.concat(F.lit("unsupported file encoding: "), "encoding"))).alias("encoding"))
    found = read_headers(spark, base)
    files = checkpointed(wanted.join(found, "file_path", "left").select(
        "file_path", "uri", "encoding", F.size("names").alias("width"),
        _column_names(F.col("names"), F.col("encoding")).alias("columns")))
    # Only names and paths reach the driver: Spark plans a scan from a list of paths in any case.
    placed = files.select(F.posexplode("columns").alias("place", "column")).groupBy("column").agg(F.min("place").alias("place"))
    unlisted = [r["column"] for r in placed.orderBy("place", "column").collect() if r["column"] not in RAW_COLUMNS]
    columns = [*RAW_COLUMNS, *unlisted]
    groups = files.groupBy("width").agg(F.array_sort(F.collect_list("file_path")).alias("paths")).orderBy("width").collect()
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_position("columns", c).cast("int") - 1)
    layouts = files.select(F.col("uri").alias("_uri"), F.col("file_path").alias(source_col), "encoding", places.alias("places"))

    extra = ["_pos"] if line_numbers else []
    parts = []
    for width, paths in groups:
        if width is None or width < 0:
            raise FileNotFoundError(f"no readable header under {root} for {paths[:5]}")
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(width)])
        with _files_per_listing_task(spark, len(paths)):
            lines = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
                          .option("encoding", "ISO-8859-1").option("mode", "FAILFAST")
                          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                          .csv([f"{base}/{p}" for p in paths]))
        # A file is never split (multiLine), so its rows keep file order in one task.
        parts.append(lines.select(F.col("_metadata.file_path").alias("_uri"), F.array(*schema.names).alias("_values"),
                                  *[F.monotonically_increasing_id().alias(c) for c in extra]))
    if not parts:
        cols = [f"{source_col} string"] + (["line_no int"] if line_numbers else [])
        return spark.createDataFrame([], ", ".join(cols + [f"{c} string" for c in RAW_COLUMNS]))
    # One row a file goes to the lines, so that lines are read, placed and returned without a shuffle.
    lines = reduce(DataFrame.unionByName, parts).join(F.broadcast(layouts), "_uri")
    raw = lines.select(source_col, *extra, *[_decoded(F.get("_values", F.get("places", F.lit(i))), F.col("encoding")).alias(c)
                                             for i, c in enumerate(columns)])
    if not line_numbers:
        return raw
    # One file's lines form one group; a file is bounded, whatever the folder's size.
    number = F.row_number().over(Window.partitionBy(source_col).orderBy("_pos"))
    return raw.select(source_col, number.cast("int").alias("line_no"), *[F.col(f"`{c}`") for c in columns])


def read_csv_folder(spark: SparkSession, root: str, file_glob: str = "*.csv",
                    encoding: str = "latin-1", source_col: str = "filename",
                    line_numbers: bool = False) -> DataFrame:
    """Every CSV file under ``root`` as one raw table, every file taken to be in ``encoding``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob)
                  .load(root).where("length > 0").select(F.expr(_rel_expr(root)).alias("file_path"), F.lit(encoding).alias("encoding")))
    return read_ledger_csvs(spark, root, files, source_col, line_numbers)
