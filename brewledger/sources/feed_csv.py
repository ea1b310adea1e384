"""Reading point-of-sale CSV exports whose headers differ from file to file.

Files name the same columns with different case, spacing and order, and some add
columns of their own, so no single schema can be applied by position.  Files
are read as lines with Spark's splittable text reader, so a large file is read
by many tasks.  Each line's number in its file comes from its split: the lines
of a split are counted (one small row per split), counts are summed over the
earlier splits of the same file, and a line's place inside its split comes from
`monotonically_increasing_id`, which increases by one per row within a task.
Every data line is then parsed with Spark's CSV parser against the width of its
own file's header, and values are picked by normalised header name.  Lines that
a quoted line break has cut apart are joined again first, in the files that have any.
Where only records are numbered, files of a few MB are instead read whole and cut at their records, without any exchange.
The small tables about files and splits are checkpointed, as each would otherwise read all text again wherever it is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewledger.functions.headers import normalized_titles
from brewledger.functions.joins import small_side
from brewledger.functions.tokens import null_tokens
from brewledger.schema import MISSING_TOKENS, SALES_COLUMNS


def _parsed_records(line: Column, width: Column, widths: Sequence[int]) -> dict[str, Column]:
    """One struct column per header width: the line parsed strictly, only where the width matches.

    A line with more or fewer fields than its header fails the read.  Each line
    is parsed once, by the parser of its own width.
    """
    # multiLine keeps line breaks inside quotes as they are.
    options = {"mode": "FAILFAST", "escape": '"', "multiLine": "true"}
    return {
        f"_r{w}": F.when(width == w, F.from_csv(line, ", ".join(f"_c{i} string" for i in range(w)), options))
        for w in sorted(set(widths))
    }


def _fields(width: Column, widths: Sequence[int]) -> Column:
    """The fields of the parsed record as an array, taken from the struct of the line's width."""
    picked = None
    for w in sorted(set(widths)):
        fields = F.array(*[F.col(f"_r{w}._c{i}") for i in range(w)])
        picked = F.when(width == w, fields) if picked is None else picked.when(width == w, fields)
    return picked.otherwise(
        F.raise_error(F.concat(F.lit("unexpected header width "), width.cast("string")))
    )


def _numbered_lines(spark: SparkSession, path: str, above: int = -1) -> DataFrame:
    """file_name, line_no (1-based, in the file) and the line's text, for every file under `path` of more than `above` bytes.

    Lines end with a line feed; a carriage return in front of it is left in the text, as it may stand inside quotes.
    """
    raw = spark.read.text(path, lineSep="\n").filter(F.col("_metadata.file_size") > above).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("_line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first_row", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(small_side(offsets.checkpoint()), ["file_name", "_block"]).select(
        "file_name",
        "_block",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast(T.LongType()).alias("line_no"),
        "_line",
    )


def _without_return(line: str) -> Column:
    """The text of a line or record without the carriage return that ends it in files with Windows line ends."""
    return F.regexp_replace(line, r"\r\z", "")


# A quoted field from its opening quote on; a quote opens a field only at its start.
_QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def _left_open(line: Column) -> Column:
    """Whether a quoted field is still open at the end of text that began outside one."""
    return line.contains('"') & F.regexp_replace(line, _QUOTED, "$1_").rlike('(^|,)"')


def _open_before(df: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Add whether a field is open before each row of a group: `_if_closed`, `_if_open` for both states at the group's start.

    `_after_closed` and `_after_open` say what each row makes of either state: keep it, settle it, or turn it
    round.  The last row that settles it counts, and how often later ones turn it.
    """
    place = Window.partitionBy(*group).orderBy(order)
    before, so_far = place.rowsBetween(Window.unboundedPreceding, -1), place.rowsBetween(Window.unboundedPreceding, 0)
    turns = (F.col("_after_closed") & ~F.col("_after_open")).cast("int")
    settles = F.when(F.col("_after_closed") == F.col("_after_open"), F.struct(F.col("_after_closed").alias("open"), "_turns"))
    known = df.withColumn("_turns", F.sum(turns).over(so_far)).withColumn("_settled", F.last(settles, ignorenulls=True).over(before))
    turned = F.coalesce(F.lag("_turns").over(place), F.lit(0)) - F.coalesce("_settled._turns", F.lit(0))

    def state(at_start: bool) -> Column:
        return F.coalesce("_settled.open", F.lit(at_start)) != (turned % 2 == 1)

    return known.withColumns({"_if_closed": state(False), "_if_open": state(True)}).drop("_turns", "_settled")


def _whole_records(lines: DataFrame) -> DataFrame:
    """Join the lines of records that quoted line breaks have cut apart.

    line_no is the record's first line, record_no counts records.  A quote inside a field that does
    not begin with one is text.  Files in which no line leaves a field open keep their lines.  In the others
    each split is put in order on its own, and one row per split carries the state to the next.
    """
    marked = lines.withColumn("_after_closed", _left_open(F.col("_line")))
    torn = small_side(marked.filter("_after_closed").select("file_name").distinct().checkpoint())
    split = ["file_name", "_block"]
    ordered = _open_before(
        marked.join(torn, "file_name", "left_semi").withColumn("_after_open", _left_open(F.concat(F.lit('"'), "_line"))), split, "line_no"
    )
    after = [F.when(F.col(c), F.col("_after_open")).otherwise(F.col("_after_closed")).alias(n)
             for c, n in (("_if_closed", "_after_closed"), ("_if_open", "_after_open"))]
    splits = ordered.groupBy(*split).agg(
        F.max_by(F.struct(*after), "line_no").alias("_end"), F.count_if(~F.col("_if_closed")).alias("_from_closed"), F.count_if(~F.col("_if_open")).alias("_from_open")
    )
    entered = _open_before(splits.select(*split, "_end.*", "_from_closed", "_from_open"), ["file_name"], "_block")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    records = F.when(F.col("_if_closed"), F.col("_from_open")).otherwise(F.col("_from_closed"))
    entered = entered.select(*split, F.col("_if_closed").alias("_entered_open"), F.coalesce(F.sum(records).over(earlier), F.lit(0)).alias("_earlier"))
    starts = ~F.when(F.col("_entered_open"), F.col("_if_open")).otherwise(F.col("_if_closed"))
    here = Window.partitionBy(*split).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    joined = (
        ordered.join(small_side(entered.checkpoint()), split)
        .withColumn("record_no", (F.col("_earlier") + F.sum(starts.cast("int")).over(here)).cast(T.LongType()))
        .groupBy("file_name", "record_no")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("n"), "_line"))).alias("_lines"))
        .select(
            "file_name", F.col("_lines")[0]["n"].alias("line_no"), "record_no",
            F.array_join(F.transform("_lines", lambda x: x["_line"]), "\n").alias("_line"),
        )
    )
    plain = lines.join(torn, "file_name", "left_anti").select("file_name", "line_no", F.col("line_no").alias("record_no"), "_line")
    return plain.unionByName(joined).withColumn("_line", _without_return("_line"))


# Files up to this size are read whole: with their records they take some tens of MB.
WHOLE_FILE_BYTES = 8 * 1024 * 1024

# A quoted field holds commas and line breaks; one that is never closed takes the rest of the file.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+|\z)|[^,\n]*+)'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"


def _records_of_whole_files(spark: SparkSession, path: str, listed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """batch_id, record_no, layout and text of the records after the header, in files up to WHOLE_FILE_BYTES."""
    text = spark.read.text(path, wholetext=True).filter(F.col("_metadata.file_size") <= WHOLE_FILE_BYTES)
    records = F.regexp_extract_all(F.regexp_replace("value", "\\A\ufeff", ""), F.lit(_RECORD), F.lit(1))
    files = text.select(F.col("_metadata.file_name").alias("file_name"), records.alias("_records")).join(small_side(listed), "file_name")
    # The layout is settled once per file, so a selection of its own; else every record would carry the whole file along.
    files = files.select("batch_id", *_layout(_without_return(F.get("_records", F.lit(0))), columns), "_records")
    # The outer form keeps Spark from cutting the text a second time to leave out empty files.
    return files.select("batch_id", "_width", "_places", F.posexplode_outer("_records").alias("_at", "_line")).filter("_at > 0").select(
        "batch_id", (F.col("_at") + 1).cast(T.LongType()).alias("record_no"), "_width", "_places", _without_return("_line").alias("_line")
    )


def _layout(header: Column, columns: Sequence[str]) -> list[Column]:
    """How a file lays out its fields: `_width`, their number, and `_places`, where each of `columns` stands (0: nowhere)."""
    titles = normalized_titles(header)
    places = F.array(*[F.array_position(titles, c).cast(T.IntegerType()) for c in columns])
    return [F.size(F.split(header, ",", -1)).alias("_width"), places.alias("_places")]


def _parse_lines(lines: DataFrame, widths: Sequence[int], columns: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """Pick `columns` from data lines (`_line`) by their file's `_layout`; tokens to NULL.

    Every other column of `lines` is kept in front.
    """
    keep = [c for c in lines.columns if c not in ("_width", "_places", "_line")]
    parsed = lines.select(
        *keep, "_places", "_width", *[c.alias(n) for n, c in _parsed_records(F.col("_line"), F.col("_width"), widths).items()]
    )
    with_fields = parsed.select(*keep, "_places", _fields(F.col("_width"), widths).alias("_fields"))
    places = [F.col("_places")[i] for i in range(len(columns))]
    picked = with_fields.select(
        *keep, *[F.when(place > 0, F.element_at("_fields", place)).alias(c) for c, place in zip(columns, places)]
    )
    return null_tokens(picked, tokens, columns)


def _file_names(spark: SparkSession, path: str) -> DataFrame:
    # Names and sizes only: the binaryFile source skips file contents when they are not selected.
    return spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("file_name"), "length")


def read_feed_csv(
    spark: SparkSession,
    path: str,
    feed_files: DataFrame,
    columns: Sequence[str] = SALES_COLUMNS,
    tokens: Sequence[str] = MISSING_TOKENS,
    number: str = "line_no",
) -> DataFrame:
    """Data lines of every CSV file under `path`: batch_id, line_no and `columns` as text.

    With `number` "record_no", records are numbered instead, so that line breaks inside fields don't count.

    `feed_files` (batch_id, file_name, header_line) lists the files expected;
    a listed file that is absent fails the read.  line_no counts the header as
    line 1.  Empty cells and missing-value tokens become NULL, and a column
    whose name the file's header lacks is NULL.
    """
    listed = feed_files.select("batch_id", "file_name")
    found = _file_names(spark, path)
    absent = listed.join(found, "file_name", "left_anti")
    first_absent = absent.select("file_name").limit(1).collect()
    if first_absent:
        raise FileNotFoundError(f"feed file not found: {first_absent[0].file_name}")
    widths = [
        r.w for r in feed_files.select(F.size(F.split("header_line", ",", -1)).alias("w")).distinct().collect()
    ]
    whole = _records_of_whole_files(spark, path, listed, columns) if number == "record_no" else None
    if whole is not None and found.filter(F.col("length") > WHOLE_FILE_BYTES).isEmpty():
        return _parse_lines(whole.filter("_line != ''"), widths, columns, tokens)
    numbered = _whole_records(_numbered_lines(spark, path, above=-1 if whole is None else WHOLE_FILE_BYTES))
    headers = numbered.filter(F.col("line_no") == 1).select("file_name", *_layout(F.col("_line"), columns))
    per_file = small_side(headers.join(listed, "file_name").checkpoint())
    lines = numbered.filter(F.col("line_no") > 1).join(per_file, "file_name").select("batch_id", number, "_width", "_places", "_line")
    if whole is not None:
        lines = whole.unionByName(lines)
    return _parse_lines(lines.filter("_line != ''"), widths, columns, tokens)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """file_name and header_line (the first line) of every file under `path`."""
    numbered = _numbered_lines(spark, path)
    return numbered.filter(F.col("line_no") == 1).select("file_name", _without_return("_line").alias("header_line"))


def read_sales_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = SALES_COLUMNS,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Every CSV file under `path`, without a file listing: file_name, line_no and `columns`.

    Each file's own first line is its header; the distinct header widths are
    read from those first lines (one small row per width reaches the driver).
    """
    numbered = _whole_records(_numbered_lines(spark, path))
    headers = small_side(
        numbered.filter(F.col("line_no") == 1).select("file_name", *_layout(F.col("_line"), columns)).checkpoint()
    )
    widths = [r._width for r in headers.select("_width").distinct().collect()]
    lines = (
        numbered.filter((F.col("line_no") > 1) & (F.col("_line") != ""))
        .join(headers, "file_name")
        .select("file_name", "line_no", "_width", "_places", "_line")
    )
    return _parse_lines(lines, widths, columns, tokens)
