"""Column expressions that read the worksheet cells as the tills typed them.

Every parser here is a native Spark expression (regular expressions and casts
that are guarded by the pattern they follow), so it runs inside whole-stage code
generation and never throws under ANSI mode: a value that does not parse
becomes null, and the matching rule reports the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: the Unicode White_Space set
# (tab, line breaks, no-break and typographic spaces, ...) plus the four
# information separators U+001C..U+001F.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())

# English month abbreviations, January first, as used by 'MMM d, yyyy' dates.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Day serial 0 of spreadsheet dates; serial n is this date plus n days.
SERIAL_EPOCH = "1899-12-30"
# Largest serial that is still a four-digit year (9999-12-31).
MAX_DATE_SERIAL = 2958465

_PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"
_SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_NAMED_DATE = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$"
# A bare number: its whole part without leading zeros, as far as a date can reach.
_WHOLE_PART = r"^0*(\d{0,9})"
_DIGIT_DATE = r"^0*[1-9]\d{7}(?:\.0*)?$"

_PLAIN_CLOCK = r"^\d{2}:\d{2}:\d{2}$"
_CLOCK_24 = r"^(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?$"
_CLOCK_12 = r"^(\d{1,2}):(\d{2})(?::(\d{2}))? ?([AaPp][Mm])$"
_DECIMAL = r"^(?:\d+(?:\.\d*)?|\.\d+)$"
_SIGNED_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"

SECONDS_PER_DAY = 86400

# Cells that are sure to parse, found by one short search. Others, such as padded ones or 29 February, may parse as well.
_DAY = r"(?:0?[1-9]|1\d|2[0-8])"
_MONTH, _MONTH_OF_30, _MONTH_OF_31 = r"(?:0?[1-9]|1[0-2])", r"(?:0?[13-9]|1[0-2])", r"(?:0?[13578]|1[02])"
_YEAR = r"[12]\d{3}"
SURE_DATE = "|".join([
    rf"^{_YEAR}-(?=\d\d-\d\d)(?:{_MONTH}-{_DAY}|{_MONTH_OF_30}-(?:29|30)|{_MONTH_OF_31}-31)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$",
    rf"^(?:{_MONTH}/{_DAY}|{_MONTH_OF_30}/(?:29|30)|{_MONTH_OF_31}/31|(?:1[3-9]|2[0-8])/{_MONTH}|(?:29|30)/{_MONTH_OF_30}|31/{_MONTH_OF_31})/{_YEAR}$",
    rf"^(?:(?:{'|'.join(MONTH_ABBREVIATIONS)}) {_DAY}|(?!Feb)(?:{'|'.join(MONTH_ABBREVIATIONS)}) (?:29|30)|(?:Jan|Mar|May|Jul|Aug|Oct|Dec) 31), {_YEAR}$",
    r"^[1-9]\d{0,5}$",
])
SURE_TIME = r"^(?:(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?|(?:0?[1-9]|1[0-2]):[0-5]\d(?::[0-5]\d)? ?[AaPp][Mm]|0?\.\d+)$"
SURE_QUANTITY = r"^\d{1,18}(?:\.0)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space of any kind; case and inner text are kept.

    Text between two visible ASCII characters, as in most cells, is not searched for white space.
    The last one is looked up as a byte, since characters would be counted from the start.
    """
    s = _col(c).cast("string")
    last = F.substring(s.cast("binary"), -1, 1)
    bare = (s >= "!") & (s < "\x7f") & last.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(bare, s).otherwise(F.btrim(s, F.lit(WHITESPACE)))


def is_blank(c) -> Column:
    """True for null text or text that is empty once trimmed."""
    t = trim_ws(c)
    return t.isNull() | (t == "")


def _ymd_date(year: Column, month: Column, day: Column) -> Column:
    """Date from parts via its canonical text; null when the day does not exist."""
    return F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string")).try_cast("date")


_PLAIN_INT = r"^[0-9]{1,18}$"


def _number(s: Column) -> Column:
    """Exact decimal value of text with a sign or decimal point ('3.0', '+2'); else null."""
    return F.when(s.rlike(_SIGNED_DECIMAL) & (F.length(s) <= 28), s.cast("decimal(38,10)"))


# Parsed cell columns added by parse_cells.
PARSED_DATE = "_date"
PARSED_SECONDS = "_seconds"
PARSED_QUANTITY = "_quantity"
PARSED_HOUR_KEY = "_hour_key"
#: Columns whose rule is that the cell can be parsed, with the parsed column.
PARSED = {"OrderDate": PARSED_DATE, "OrderTime": PARSED_SECONDS, "Quantity": PARSED_QUANTITY}


def trimmed(column: str) -> str:
    """Name of the trimmed copy of a text column added by parse_cells."""
    return f"_trim_{column}"


def parse_cells(lines: DataFrame, text_columns: list[str] | tuple = ()) -> DataFrame:
    """Add the parsed values of the date, time, quantity and hour cells, and trimmed text.

    Adds ``_date`` (date), ``_seconds`` (seconds after midnight), ``_quantity``
    (bigint), ``_hour_key`` (int) and ``_trim_<column>`` for each text column;
    a value that does not parse is null.  Accepted forms, after trimming white
    space:

    * date: ``yyyy-MM-dd`` with an optional `` HH:mm:ss``; ``M/d/yyyy`` (read as
      ``d/M/yyyy`` when the first number exceeds 12); ``MMM d, yyyy`` with an
      English month abbreviation; a bare number up to 9999-12-31, rounded down,
      as days after 1899-12-30; eight digits as ``yyyyMMdd``.  The day must exist.
    * time: ``H:mm``, ``H:mm:ss`` with an optional fraction of a second
      (dropped), ``h:mm`` or ``h:mm:ss`` with AM/PM, or a day fraction in [0, 1]
      rounded to the nearest second (1 wraps to midnight).
    * quantity: a whole number at least 0 ('3.0' passes); hour: a whole number.

    The work is staged in projections: each cell is trimmed once, then classified,
    then split into its parts unless it has the usual form, then interpreted.
    Spark keeps an expensive expression that is used more than once in its own
    projection, so no regular expression runs twice on a cell (inside one CASE
    expression Spark would re-evaluate it per use).

    Projections with a higher-order function are compiled in many small methods.
    Without one, Spark fuses them into a method that is too long for the JVM to
    compile, and parsing takes several times as long.
    """
    staged = lines.select(
        "*",
        trim_ws("OrderDate").alias("_d"),
        trim_ws("OrderTime").alias("_t"),
        trim_ws("Quantity").alias("_q"),
        trim_ws("Hour").alias("_h"),
        *[trim_ws(c).alias(trimmed(c)) for c in text_columns],
    )
    d, t = F.col("_d"), F.col("_t")
    date_kind = (
        F.when(d.rlike(_PLAIN_DATE), 0).when(d.rlike(_ISO_DATE), 1).when(d.rlike(_SLASH_DATE), 2)
        .when(d.rlike(_NAMED_DATE), 3).when(d.rlike(_DECIMAL), 4)
    )
    time_kind = (
        F.when(t.rlike(_PLAIN_CLOCK), 0).when(t.rlike(_CLOCK_24), 1)
        .when(t.rlike(_CLOCK_12), 2).when(t.rlike(_DECIMAL), 3)
    )
    classified = staged.select(
        "*", date_kind.alias("_dk"), time_kind.alias("_tk"),
        F.col("_q").rlike(_PLAIN_INT).alias("_qk"), F.col("_h").rlike(_PLAIN_INT).alias("_hk"),
    )
    dk, tk = F.col("_dk"), F.col("_tk")
    time_parts = F.regexp_extract_all(t, F.lit(r"[0-9]+"), 0)
    split = classified.select(
        "*",
        F.when(dk.isin(2, 3), F.regexp_extract_all(d, F.lit(r"[0-9]+|[A-Za-z]+"), 0)).alias("_dp"),
        F.when(dk == 4, F.concat(F.lit("0"), F.regexp_extract(d, _WHOLE_PART, 1))).alias("_dn"),
        F.when(tk.isin(1, 2), F.transform(time_parts, lambda part: part.try_cast("int"))).alias("_tp"),
        F.when(~F.col("_qk"), _number(F.col("_q"))).alias("_qn"),
        F.when(~F.col("_hk"), _number(F.col("_h"))).alias("_hn"),
    )

    dp = F.col("_dp")
    first, second = dp[0].cast("int"), dp[1].cast("int")
    slash = _ymd_date(dp[2], F.when(first > 12, second).otherwise(first), F.when(first > 12, first).otherwise(second))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), dp[0])
    named = F.when(month_no > 0, _ymd_date(dp[2], month_no, dp[1]))
    digits, number = F.col("_dn"), F.col("_dn").cast("int")
    serial = F.when(number <= MAX_DATE_SERIAL, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), number)).when(
        d.rlike(_DIGIT_DATE), _ymd_date(F.substring(digits, 2, 4), F.substring(digits, 6, 2), F.substring(digits, 8, 2))
    )
    parsed_date = (
        F.when(dk == 0, d.try_cast("date")).when(dk == 1, d.try_cast("timestamp_ntz").cast("date"))
        .when(dk == 2, slash).when(dk == 3, named).when(dk == 4, serial)
    )

    def clock(hour: Column, minute: Column, second: Column) -> Column:
        total = F.aggregate(F.array(hour, minute, second), F.lit(0), lambda sum_, part: sum_ * 60 + part)
        return F.when((hour <= 23) & (minute <= 59) & (second <= 59), total)

    hh, mm, ss = (F.substring(t, at, 2).cast("int") for at in (1, 4, 7))
    plain = F.when((hh <= 23) & (mm <= 59) & (ss <= 59), hh * 3600 + mm * 60 + ss)
    tp = F.col("_tp")
    ss = F.when(F.size(tp) >= 3, tp[2]).otherwise(0)
    pm = F.upper(F.substring(t, -2, 2)) == "PM"
    hour12 = F.when(tp[0].between(1, 12), F.pmod(tp[0], F.lit(12)) + F.when(pm, 12).otherwise(0))
    x = t.cast("double")
    fraction = F.when(x.between(0.0, 1.0), F.pmod(F.rint(x * SECONDS_PER_DAY).cast("int"), F.lit(SECONDS_PER_DAY)))
    seconds = (
        F.when(tk == 0, plain).when(tk == 1, clock(tp[0], tp[1], ss))
        .when(tk == 2, clock(hour12, tp[1], ss)).when(tk == 3, fraction).cast("int")
    )

    qn, hn = F.col("_qn"), F.col("_hn")
    quantity = F.when(F.col("_qk"), F.col("_q").cast("bigint")).when((qn >= 0) & (qn % 1 == 0), qn.try_cast("bigint"))
    whole_hour = F.when(F.col("_hk"), F.col("_h").cast("bigint")).when(hn % 1 == 0, hn.try_cast("bigint"))
    hour_key = F.when(whole_hour.between(-2147483648, 2147483647), whole_hour.cast("int"))

    return split.select(
        *lines.columns,
        *[trimmed(c) for c in text_columns],
        parsed_date.alias(PARSED_DATE),
        seconds.alias(PARSED_SECONDS),
        quantity.alias(PARSED_QUANTITY),
        hour_key.alias(PARSED_HOUR_KEY),
    )


def format_hms(seconds) -> Column:
    """Render seconds after midnight as ``HH:mm:ss``; null stays null."""
    s = _col(seconds)
    # As one number 1hhmmss, whose leading 1 keeps the zeros.
    digits = (F.lit(1000000) + F.floor(s / 3600) * 4000 + F.floor(s / 60) * 40 + s).cast("string")
    return F.concat(F.substring(digits, 2, 2), F.lit(":"), F.substring(digits, 4, 2), F.lit(":"), F.substring(digits, 6, 2))


def hour_of(seconds) -> Column:
    """Hour of day (0..23) of seconds after midnight."""
    return F.floor(_col(seconds) / 3600).cast("int")


# Largest magnitude that still fits decimal(18,2).
MONEY_LIMIT = 1e16


def money_ok(c) -> Column:
    """True when a money cell is present and finite (and fits ``decimal(18,2)``)."""
    x = _col(c).cast("double")
    return F.coalesce(F.abs(x) < F.lit(MONEY_LIMIT), F.lit(False))


def round_money(c) -> Column:
    """Round to cents as round-half-even of ``x * 100`` computed in double, typed ``decimal(18,2)``.

    1.015 gives 1.01 (101.49999... in double) and 0.545 gives 0.55.
    """
    x = _col(c).cast("double")
    return F.when(money_ok(x), (F.rint(x * 100) / 100).cast("decimal(18,2)"))


def text_ok(c) -> Column:
    """True for text that is not blank; most text shows this by a visible ASCII character at its start."""
    return _col(c).between("!", "~") | ~is_blank(c)
