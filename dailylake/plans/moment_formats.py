"""Infer the formats of creation times that the known formats cannot parse.

Strings are grouped by *shape*: their separators and token types. Every candidate format is
tried and scored over the rows of a shape. Candidates are ranked by matches with the orders'
date part columns, then by dates close to the ingest date, so an ambiguous value such as
`03.04.2021` is parsed like the unambiguous values of the same shape.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.moments import parse_date
from dailylake.functions.sql import identifier, format_literals
from dailylake.operators.skew import lookup_join
from dailylake.plans.facts import with_order_date
from dailylake.runtime import materialize

# Three-letter month abbreviations in English and Portuguese.
MONTH_NAMES = (
    *"jan feb mar apr may jun jul aug sep oct nov dec".split(),
    *"jan fev mar abr mai jun jul ago set out nov dez".split(),
)

# A parsed date this close to the ingest date adds to its format's score. Dates further away are still parsed.
DATE_TOLERANCE_DAYS = 366

_DATE_PART_PATTERN = r"(\d{1,4}|\p{L}{3,9})"
_SEPARATOR_PATTERN = r"( de |[-/., ]{1,2})"
_WEEKDAY_PATTERN = r"(?:(?i:mon|tue|wed|thu|fri|sat|sun)\p{L}{0,6}\.?,? )?"
_TIMEZONE_PATTERN = r"(?: ?(?:Z|UTC|GMT))?(?: ?[+-]\d\d(?::?\d\d)?)?"
_TIME_PATTERN = rf"(?:(T|,? )(\d\d?):(\d\d)(?::(\d\d(?:\.\d{{1,9}})?))?( ?[AaPp][Mm])?{_TIMEZONE_PATTERN})?"
_DATETIME_PATTERN = rf"^{_WEEKDAY_PATTERN}{_DATE_PART_PATTERN}{_SEPARATOR_PATTERN}{_DATE_PART_PATTERN}{_SEPARATOR_PATTERN}{_DATE_PART_PATTERN}{_TIME_PATTERN}\z"
_TOKENS = (
    "part_0",
    "gap_0",
    "part_1",
    "gap_1",
    "part_2",
    "gap_2",
    "hours",
    "minutes",
    "seconds",
    "half_day",
)

# In a shape, fractions and numbers of up to two digits collapse to one digit; longer numbers keep their length.
_SHAPE_DIGITS_PATTERN = r"(?<=\d{5}\.|:\d\d\.)\d+|(?<!\d)\d\d?(?!\d)|\d"

# Epoch-based formats: (epoch date, seconds per unit, typical number of digits).
_EPOCH_FORMATS = {
    "spreadsheet days": ("1899-12-30", "86400", "5"),
    "epoch seconds": ("1970-01-01", "1", "9,10"),
    "epoch milliseconds": ("1970-01-01", "0.001", "12,13"),
}


def infer_timestamp_formats(orders: DataFrame) -> DataFrame:
    """Return one row per order with an unparseable creation time, parsed with the format inferred for its shape.

    `supporting_rows` counts the rows that format parses. The inferred columns are null for malformed
    values and invalid dates. Weekdays and time zones are ignored, so times are not converted.
    """
    shape_expr = rf"regexp_replace(regexp_replace(text, r'{_SHAPE_DIGITS_PATTERN}', '9'), r'\p{{L}}+', 'a')"
    unparsed = _with_tokens(
        with_order_date(orders).where(
            "date IS NULL AND order_moment_created IS NOT NULL"
        ),
        "true",
    )
    candidates = materialize(
        unparsed.selectExpr(
            "order_id",
            "order_moment_created",
            "year",
            "month",
            "day",
            "ingest_date",
            f"{shape_expr} AS shape",
            f"array({', '.join(_candidate_parse_exprs('yMd', 'dMy', 'Mdy'))}) AS readings",
        )
    )
    matches_date_parts = "year(reading.moment) = year AND month(reading.moment) = month AND day(reading.moment) = day"
    best_formats = (
        candidates.selectExpr("*", "posexplode(readings) AS (way, reading)")
        .where("reading.moment IS NOT NULL")
        .groupBy("shape", "way")
        .agg(
            F.expr(f"count_if({matches_date_parts}) AS agreeing"),
            F.expr(
                f"count_if(abs(datediff(reading.moment, ingest_date)) <= {DATE_TOLERANCE_DAYS}) AS near"
            ),
            F.expr("count(*) AS readable"),
        )
        .groupBy("shape")
        .agg(
            F.expr("max(struct(agreeing, near, readable, -way AS rank, way)) AS winner")
        )
    )
    return (
        lookup_join(candidates, best_formats, ["shape"], "left")
        .selectExpr(
            "*",
            "get(filter(readings, (r, way) -> way = winner.way AND r.moment IS NOT NULL), 0) AS reading",
        )
        .selectExpr(
            "order_id",
            "order_moment_created",
            "reading.format AS guessed_format",
            "reading.moment AS created_at",
            "date(reading.moment) AS date",
            "CASE WHEN reading IS NOT NULL THEN winner.readable END AS supporting_rows",
            f"{matches_date_parts} AS matches_day_columns",
        )
    )


def with_inferred_timestamps(orders: DataFrame) -> DataFrame:
    """Rewrite creation times that need an inferred format as ISO dates, and flag them as `guessed`.

    Each value is parsed independently, month first if ambiguous, so a published date never
    depends on which other rows are in the run.

    Inference is pruned from plans that use neither the time nor the flag. Materialize before filtering
    on either, since Spark inlines the inference expression into each filter.
    """
    tokenized = _with_tokens(
        orders.withColumn("known_date", parse_date("order_moment_created")),
        "known_date IS NULL",
    )
    timestamp_exprs = ", ".join(
        f"{candidate}.moment"
        for candidate in _candidate_parse_exprs("Mdy", "dMy", "yMd")
    )
    parsed = tokenized.selectExpr(
        "*", f"if(text IS NULL, NULL, date(coalesce({timestamp_exprs}))) AS guess"
    )
    rewritten = parsed.withColumn(
        "order_moment_created", F.expr("coalesce(string(guess), order_moment_created)")
    )
    return rewritten.selectExpr(
        *map(identifier, orders.columns), "guess IS NOT NULL AS guessed"
    )


def _with_tokens(orders: DataFrame, condition: str) -> DataFrame:
    """Add the creation time `text`, its tokens and their candidate numeric values for rows matching `condition`.

    A single regex match extracts all tokens. Missing tokens are empty, as are all tokens if there is no match.
    """
    trimmed = orders.selectExpr(
        "*", f"CASE WHEN {condition} THEN trim(order_moment_created) END AS text"
    )
    group_refs = ";".join(f"${i}" for i, _ in enumerate(_TOKENS, 1))
    matched = trimmed.selectExpr(
        "*",
        f"split(regexp_replace(text, r'{_DATETIME_PATTERN}|(?s)^.*', '{group_refs}'), ';') AS tokens",
    )
    tokenized = matched.selectExpr(
        "*", *(f"tokens[{i}] AS {name}" for i, name in enumerate(_TOKENS))
    )
    return tokenized.selectExpr("*", *_date_part_exprs())


def _date_part_exprs() -> list[str]:
    """Build expressions that parse each of the three date parts as a year, month and day, plus the time of day.

    All candidate formats share these; inlining them would generate a method too large for the JVM to compile.
    Only digits are cast and months above 12 become null, since each failure costs Spark an exception.
    """
    number_expr = "if(part BETWEEN '0' AND '9999', int(part), NULL)"
    month_position_expr = f"nullif(array_position(array({format_literals(MONTH_NAMES)}), lower(left(part, 3))), 0)"
    part_exprs = {
        "as_year": f"CASE length(part) WHEN 2 THEN 2000 WHEN 4 THEN 0 END + {number_expr}",
        "as_month": f"""CASE WHEN part >= 'A' THEN int(({month_position_expr} - 1) % 12 + 1)
                             WHEN length(part) < 3 AND {number_expr} <= 12 THEN int(part) END""",
        "as_day": f"if(length(part) < 3, {number_expr}, NULL)",
    }
    hour_expr = "int(concat('0', hours))"
    return [
        *(
            f"transform(array(part_0, part_1, part_2), part -> {sql}) AS {name}"
            for name, sql in part_exprs.items()
        ),
        f"""CASE WHEN half_day = '' THEN {hour_expr}
                 WHEN {hour_expr} BETWEEN 1 AND 12
                 THEN {hour_expr} % 12 + if(lower(trim(half_day)) = 'pm', 12, 0) END AS clock_hour""",
        "int(concat('0', minutes)) AS clock_minute",
        "coalesce(try_cast(nullif(seconds, '') AS decimal(8, 6)), 0) AS clock_second",
    ]


def _candidate_parse_exprs(*orders: str) -> list[str]:
    return [
        *map(_parse_delimited_expr, orders),
        _parse_compact_expr(),
        *map(_parse_epoch_expr, _EPOCH_FORMATS),
    ]


def _parse_delimited_expr(order: str) -> str:
    """Build an expression that parses a delimited year, month and day in the given order, with an optional time."""
    year, month, day = (f"part_{order.index(letter)}" for letter in "yMd")
    timestamp_expr = f"""try_make_timestamp_ntz(
        as_year[{order.index("y")}], as_month[{order.index("M")}], as_day[{order.index("d")}],
        clock_hour, clock_minute, clock_second)"""
    part_formats = {
        "y": f"repeat('y', length({year}))",
        "M": f"CASE WHEN length({month}) < 3 THEN 'M' WHEN length({month}) = 3 THEN 'MMM' ELSE 'MMMM' END",
        "d": "'d'",
    }
    time_format = """if(hours = '', '', concat(if(half_day = '', 'H', 'h'), ':mm', if(seconds = '', '', ':ss'),
                                         if(contains(seconds, '.'), '.S', ''), if(half_day = '', '', ' a')))"""
    date_format = ", ".join(
        f"{part_formats[letter]}, gap_{i}" for i, letter in enumerate(order)
    )
    return f"struct(concat({date_format}, {time_format}) AS format, {timestamp_expr} AS moment)"


def _parse_compact_expr() -> str:
    digits = "rpad(translate(text, 'T ', ''), 14, '0')"
    formatted = (
        rf"regexp_replace({digits}, r'(....)(..)(..)(..)(..)(..)', '$1-$2-$3 $4:$5:$6')"
    )
    timestamp_expr = rf"CASE WHEN text RLIKE r'^\d{{8}}([T ]?\d{{4}}(\d\d)?)?\z' THEN try_cast({formatted} AS timestamp_ntz) END"
    return f"struct(left('yyyyMMddHHmmss', length(translate(text, 'T ', ''))) AS format, {timestamp_expr} AS moment)"


def _parse_epoch_expr(name: str) -> str:
    epoch, seconds_per_unit, digits = _EPOCH_FORMATS[name]
    seconds = f"try_cast(text AS double) * {seconds_per_unit}"
    timestamp_expr = rf"""CASE WHEN text RLIKE r'^\d{{{digits}}}(\.\d+)?\z' AND {seconds} < 1e10
                       THEN timestampadd(MILLISECOND, bigint(round({seconds} * 1000)), TIMESTAMP_NTZ '{epoch}') END"""
    return f"struct('{name}' AS format, {timestamp_expr} AS moment)"
