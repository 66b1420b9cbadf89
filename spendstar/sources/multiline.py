"""Assemble CSV records from text lines that may have been read in separate input splits.

Spark's CSV reader can't split a file whose quoted fields contain line breaks, but its text reader can.
A quoted field opens only with a quote at the start of a field, and closes only with a quote before a
delimiter or the end of the line. If the next quote is neither, or there is none within ``MAX_RECORD_LINES``,
the opening quote is treated as unmatched: its line and the following lines are separate records.

Quote matching runs only on lines that contain quotes. Other lines are shuffled only if they are
part of a multiline record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from spendstar.plans.joins import join_derived, join_lookup
from spendstar.plans.staging import materialize, materialize_with_metrics

MAX_RECORD_LINES = 100_000

_INSIDE = '(?:[^"]++|"")*+'
QUOTED = f'"{_INSIDE}"'
_TO_OPEN_FIELD = rf'(?:(?:{QUOTED}|(?!"))[^;]*+;)*+"{_INSIDE}\z'
_CLOSES = rf'\A{_INSIDE}"(?:;|\r?\z)'
_STAYS_OPEN = rf'\A{_INSIDE}(?:\z|";{_TO_OPEN_FIELD})'


def ends_in_quoted_field(text: str = "value") -> Column:
    """Check whether column ``text``, parsed from the start of a record, ends inside a quoted field."""
    return F.col(text).contains('"') & F.col(text).rlike(rf"\A{_TO_OPEN_FIELD}")


def _add_line_positions(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the lines with a ``position`` that is sequential within each file.

    Also returns whether any line leaves a quoted field open.
    """
    lines = lines.withColumns(
        {"position": F.monotonically_increasing_id(), "opens": ends_in_quoted_field()}
    )
    lines, metrics = materialize_with_metrics(
        lines, opens=F.max("opens"), last_split=F.max("split")
    )
    if metrics["last_split"] is not None:
        cumulative_count = F.sum("n").over(
            Window.partitionBy("source_file").orderBy("split")
        )
        position_offsets = (
            lines.filter("split IS NOT NULL")
            .groupBy("source_file", "split")
            .agg(F.count("*").alias("n"), F.max("position").alias("last"))
            .select(
                "source_file",
                "split",
                (cumulative_count - F.col("last")).alias("shift"),
            )
        )
        lines = join_derived(lines, position_offsets, ["source_file", "split"], "left")
        lines = lines.withColumn("position", F.expr("position + coalesce(shift, 0)"))
    return lines, bool(metrics["opens"])


def _accumulate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each quote state transition in ``steps`` with the preceding ones in ``window``.

    After a step, a field is open if ``coalesce(sets, previous state) + flips`` is odd. Most lines set the
    state unconditionally. A lone quote toggles it: it closes a field if one is open, and otherwise opens one.
    """
    cumulative_flips = F.sum("flips").over(window)
    accumulated = steps.withColumns(
        {
            "flips": cumulative_flips,
            "sets": F.col("sets") + F.col("flips") + cumulative_flips,
        }
    )
    return accumulated.withColumn("sets", F.last("sets", ignorenulls=True).over(window))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``position`` of each line in a multiline record, with the record's start in ``opened_at``.

    Windows are partitioned by bands (fixed-size ranges of lines); the per-file window sees only one row per band.
    """
    text = F.col("value")
    band_keys = ["source_file", "band"]
    quote_lines = lines.filter(text.contains('"')).select(
        "source_file",
        "position",
        F.expr(f"position div {MAX_RECORD_LINES} AS band"),
        "opens",
        text.rlike(_STAYS_OPEN).alias("stays"),
        text.rlike(f"{_STAYS_OPEN}|{_CLOSES}").alias("can_continue"),
    )
    quote_lines = quote_lines.selectExpr(
        "*",
        "if(can_continue AND stays != opens, NULL, int(opens)) AS sets",
        "int(can_continue AND opens AND NOT stays) AS flips",
    )
    line_window = Window.partitionBy(*band_keys).orderBy("position")
    band_window = Window.partitionBy("source_file").orderBy("band")

    def get_previous_state(window: WindowSpec, initial_state: Column) -> Column:
        return F.coalesce(F.lag("sets").over(window), initial_state) + F.lag(
            "flips", default=0
        ).over(window)

    quote_lines = _accumulate_quote_state(quote_lines, line_window)
    band_transitions = quote_lines.groupBy(*band_keys).agg(
        *(F.max_by(name, "position").alias(name) for name in ("sets", "flips"))
    )
    entry_states = _accumulate_quote_state(band_transitions, band_window).select(
        *band_keys, get_previous_state(band_window, F.lit(0)).alias("entry")
    )
    is_continuation = F.col("can_continue") & (
        get_previous_state(line_window, F.col("entry")) % 2 == 1
    )
    boundaries = (
        quote_lines.join(entry_states, band_keys)
        .withColumn("continues", is_continuation)
        .filter("if(continues, NOT stays, opens)")
    )
    # A record may start in one band and end in the next.
    boundaries = boundaries.withColumn(
        "band", F.expr("explode(sequence(band, band + int(NOT continues)))")
    )
    return (
        boundaries.withColumn(
            "opened_at",
            F.max(F.expr("if(continues, NULL, position)")).over(line_window),
        )
        .filter(f"continues AND position - opened_at < {MAX_RECORD_LINES}")
        .selectExpr(
            "source_file",
            "opened_at",
            "explode(sequence(opened_at, position)) AS position",
        )
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines (``source_file``, ``split``, ``value``) into records (``source_file``, ``position``, ``value``).

    ``split`` is the start offset of the line's input split, or null if its file is read whole.
    ``position`` orders the records within a file. The lines are scanned once; the result is cheap to reread.
    """
    lines, has_open_quotes = _add_line_positions(lines)
    if not has_open_quotes:
        return lines.select("source_file", "position", "value")
    spans = materialize(_find_multiline_spans(lines))
    join_keys = ["source_file", "position"]
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "value")))["value"], "\n"
    )
    multiline_records = (
        join_lookup(lines, spans, join_keys)
        .groupBy("source_file", "opened_at")
        .agg(record_text.alias("value"))
    )
    return (
        join_lookup(lines, spans, join_keys, "left_anti")
        .select(*join_keys, "value")
        .union(materialize(multiline_records))
    )
