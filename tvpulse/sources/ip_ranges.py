"""The IP location file: lines of text to validated, join-ready ranges.

Each non-blank line is ``country TAB province TAB city TAB isp TAB start TAB
end`` with inclusive unsigned decimal bounds. The file may be unsorted, hold
repeated lines, blank lines and stray carriage returns. Loading rejects lines
of the wrong shape, inverted ranges and overlapping ranges, since a lookup
against overlapping ranges has no single answer.

For the join each range is listed once per 64K-address block it touches
(``ip >> 16``), which turns the range lookup into an equality join that Spark
runs as a hash join. Disjoint IPv4 ranges gain at most 65,536 extra rows that
way, so the listing stays small and its size is measured before it is
broadcast. Ranges beyond that width are listed in the same way by larger blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.operators.scan import prior_max

PLACE_COLUMNS = ("country", "province", "city", "isp")
RANGE_COLUMNS = (*PLACE_COLUMNS, "ip_start", "ip_end")

# A range is listed by the smallest of these block sizes, in bits, of which it
# touches at most MAX_BLOCKS blocks. IPv4 ranges always fit the first.
BLOCK_BITS = (16, 32, 48)
MAX_BLOCKS = 1 << 16
# Largest block listing sent to every task, in bytes; above it the join shuffles.
BROADCAST_MAX_BYTES = 256 << 20
# Bytes of a listed row besides its place names: two bounds, the block and row overhead.
ROW_BYTES = 96

# Reference SQL (DuckDB dialect) over the location file's lines.
_LINE_FIELDS_SQL = """
WITH lines AS (
  SELECT line_no, line, regexp_matches(line, '^[ \t\n\r\x0B\x0C]*$') AS blank,
         list_transform(string_split(line, chr(9)),
                        lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS fields
  FROM ip_area_lines
)
"""

IP_RANGES_SQL = _LINE_FIELDS_SQL + """
SELECT DISTINCT fields[1] AS country, fields[2] AS province, fields[3] AS city, fields[4] AS isp,
       CAST(fields[5] AS BIGINT) AS ip_start, CAST(fields[6] AS BIGINT) AS ip_end
FROM lines
WHERE NOT blank
"""

IP_RANGE_AUDIT_SQL = _LINE_FIELDS_SQL + """
, parsed AS (
  SELECT *, CASE WHEN NOT blank THEN TRY_CAST(fields[5] AS BIGINT) END AS start_num,
         CASE WHEN NOT blank THEN TRY_CAST(fields[6] AS BIGINT) END AS end_num,
         CASE WHEN NOT blank THEN min(line_no) OVER (PARTITION BY blank, fields) END AS first_no
  FROM lines
)
SELECT line_no,
       CASE WHEN blank THEN 'blank' WHEN first_no < line_no THEN 'repeat' ELSE 'range' END AS kind,
       start_num AS ip_start, end_num AS ip_end,
       suffix(line, chr(13)) AS had_cr,
       coalesce(NOT blank AND start_num < max(start_num) OVER (
           ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS out_of_order
FROM parsed
"""


class InvalidRangeFile(ValueError):
    """The IP location file cannot be used for lookups."""


def trim_space(c: Column) -> Column:
    """Strip surrounding white space, carriage returns and tabs included."""
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def range_lines(lines: DataFrame) -> DataFrame:
    """One row per line: blank flag, trimmed fields and parsed bounds."""
    fields = F.transform(F.split(F.col("line"), "\t", -1), trim_space)
    parsed = lines.select(
        "line_no",
        "line",
        F.col("line").rlike(r"\A\s*\z").alias("blank"),
        fields.alias("fields"),
    )
    return parsed.select(
        "line_no",
        "line",
        "blank",
        "fields",
        F.size("fields").alias("n_fields"),
        *[F.get("fields", i).alias(name) for i, name in enumerate(PLACE_COLUMNS)],
        F.get("fields", 4).try_cast("bigint").alias("ip_start"),
        F.get("fields", 5).try_cast("bigint").alias("ip_end"),
    )


def _blocks(bits: int) -> Column:
    """Blocks of ``2**bits`` addresses that a range touches."""
    return F.shiftright("ip_end", bits) - F.shiftright("ip_start", bits) + 1


def _listed_by(bits: int) -> Column:
    """Whether a range is listed by this block size: the smallest that needs few enough blocks."""
    listed = _blocks(bits) <= MAX_BLOCKS
    for smaller in BLOCK_BITS[: BLOCK_BITS.index(bits)]:
        listed &= _blocks(smaller) > MAX_BLOCKS
    return listed


def _list_blocks(ranges: DataFrame, bits: int) -> DataFrame:
    """One row per block that a range listed by this size touches."""
    touched = F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))
    return ranges.where(_listed_by(bits)).select(F.explode(touched).alias("block"), *RANGE_COLUMNS)


def _overlaps(ranges: DataFrame) -> DataFrame:
    """Ranges that start where another starts, or inside one that starts earlier."""
    starts = ranges.groupBy("ip_start").agg(F.count(F.lit(1)).alias("n"), F.max("ip_end").alias("ip_end"))
    scanned = prior_max(starts, [], "ip_start", "ip_end", "reached", block_bits=24)
    return scanned.where((F.col("n") > 1) | (F.col("reached") >= F.col("ip_start")))


@dataclass(frozen=True)
class RangeTable:
    """Validated ranges, and their block listings used for joins: (bits, bytes, listing)."""

    ranges: DataFrame
    listings: tuple[tuple[int, int, DataFrame], ...]


def load_ip_ranges(lines: DataFrame) -> RangeTable:
    """Validate the location file and prepare it for lookups.

    Runs two small aggregations over the file; raises :class:`InvalidRangeFile`
    when a line is malformed, a range is inverted or two distinct ranges overlap.
    """
    parsed = range_lines(lines).where(~F.col("blank"))
    well_shaped = F.coalesce(
        (F.col("n_fields") == 6) & (F.col("ip_start") >= 0) & (F.col("ip_start") <= F.col("ip_end")), F.lit(False)
    )
    ranges = parsed.where(well_shaped).select(*RANGE_COLUMNS).dropDuplicates()

    row_bytes = F.lit(ROW_BYTES) + sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in PLACE_COLUMNS)
    size = lambda bits: F.sum(F.when(well_shaped & _listed_by(bits), _blocks(bits) * row_bytes)).alias(str(bits))
    facts = parsed.agg(F.count_if(~well_shaped).alias("bad"), *[size(bits) for bits in BLOCK_BITS]).first()
    if facts["bad"]:
        raise InvalidRangeFile(f"{facts['bad']} malformed or inverted range lines")
    overlaps = _overlaps(ranges).count()
    if overlaps:
        raise InvalidRangeFile(f"{overlaps} ranges start inside another")
    sizes = [(bits, facts[str(bits)] or 0) for bits in BLOCK_BITS]
    return RangeTable(ranges, tuple((b, n, _list_blocks(ranges, b)) for b, n in sizes if n or b == BLOCK_BITS[0]))


def attach_location(df: DataFrame, ip_num: str, table: RangeTable, prefix: str = "geo_") -> DataFrame:
    """Left-join the range holding ``ip_num``; adds ``<prefix>country`` etc.

    Rows without a holding range, or with a NULL number, keep NULL place
    columns; exactly one output row per input row since ranges are disjoint.
    A block listing is broadcast only when its measured size is at most
    :data:`BROADCAST_MAX_BYTES`; otherwise both sides shuffle on the block.
    """
    places = {}
    for bits, size, listing in table.listings:
        b = listing.toDF("__block", *[f"__{c}" for c in RANGE_COLUMNS])
        if size <= BROADCAST_MAX_BYTES:
            b = F.broadcast(b)
        holds = (F.shiftright(df[ip_num], bits) == b["__block"]) & df[ip_num].between(b["__ip_start"], b["__ip_end"])
        df = df.join(b, holds, "left")
        places = {prefix + c: F.coalesce(*[F.col(p) for p in places if p == prefix + c], F.col(f"__{c}")) for c in PLACE_COLUMNS}
        df = df.withColumns(places).drop("__block", *[f"__{c}" for c in RANGE_COLUMNS])
    return df


def audit_range_lines(lines: DataFrame) -> DataFrame:
    """Classify every line of the location file.

    ``kind`` is blank, repeat (same six trimmed fields as an earlier line) or
    range; ``out_of_order`` marks a non-blank line starting below the greatest
    start of the non-blank lines before it.
    """
    parsed = range_lines(lines)
    first_seen = Window.partitionBy("fields")
    parsed = parsed.withColumn(
        "first_no",
        F.when(~F.col("blank"), F.min("line_no").over(first_seen)),
    )
    starts = parsed.withColumn("start_seen", F.when(~F.col("blank"), F.col("ip_start")))
    scanned = prior_max(starts, [], "line_no", "start_seen", "prior_start")
    kind = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("first_no") < F.col("line_no"), F.lit("repeat"))
        .otherwise(F.lit("range"))
    )
    out_of_order = F.coalesce(
        ~F.col("blank") & (F.col("ip_start") < F.col("prior_start")), F.lit(False)
    )
    return scanned.select(
        "line_no",
        kind.alias("kind"),
        F.when(~F.col("blank"), F.col("ip_start")).alias("ip_start"),
        F.when(~F.col("blank"), F.col("ip_end")).alias("ip_end"),
        F.col("line").endswith("\r").alias("had_cr"),
        out_of_order.alias("out_of_order"),
    )
