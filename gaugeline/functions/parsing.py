"""Strict string parsing, written as SQL expressions so DataFrame code and catalog views share one definition.

Spark's casts are lenient: they accept padding, `NaN`, `1d`, bare dates and zone offsets. These are invalid in
sensor data, so the format is validated before casting. Each parsing expression returns null for invalid input.
"""

DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
# Arbitrary marker that is not expected to appear in any payload.
JSON_SENTINEL = "7c1e40b9"


def full_match_sql(text: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether the entire string matches `pattern`."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def decimal_sql(text: str) -> str:
    """Return SQL that parses a finite decimal number with an optional exponent."""
    number = f"try_cast({text} AS DOUBLE)"
    is_decimal = f"{full_match_sql(text, DECIMAL_PATTERN)} AND abs({number}) < double('Infinity')"
    return f"CASE WHEN {is_decimal} THEN {number} END"


def time_sql(text: str) -> str:
    """Return SQL that parses a valid `yyyy-MM-dd HH:mm:ss`, allowing a `T` separator and up to 6 fractional digits."""
    return f"CASE WHEN {full_match_sql(text, TIME_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def json_with_sentinel_sql(text: str) -> str:
    """Return SQL that wraps the text in a JSON array ending with an object whose `seal` field is `JSON_SENTINEL`.

    Spark's JSON parsers stop after the first value and ignore trailing content. The text is exactly one JSON
    value if this array parses and the sentinel is its second and last item.
    """
    return f"""concat('[', {text}, ',{{"seal":"{JSON_SENTINEL}"}}]')"""


def parse_json_items_sql(text: str, item_type: str) -> str:
    """Return SQL that parses the text and its sentinel as strict JSON, for use with `extract_single_item_sql`.

    `item_type` must be able to hold the sentinel's `seal` field.
    """
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    return f"from_json({json_with_sentinel_sql(text)}, 'array<{item_type}>', {options})"


def extract_single_item_sql(items: str) -> str:
    return f"CASE WHEN array_size({items}) = 2 AND contains(string({items}[1]), '{JSON_SENTINEL}') THEN {items}[0] END"


def parse_json_object_sql(text: str) -> str:
    """Return SQL that parses the text as a variant if it is exactly one JSON object.

    Text that ends at its first closing brace does not need the sentinel check.
    """
    is_flat_object = full_match_sql(text, r"\{[^}]*\}")
    starts_with_brace = full_match_sql(text, r"\s*\{(?s:.*)")
    parsed_with_sentinel = extract_single_item_sql(
        f"(try_parse_json({json_with_sentinel_sql(text)})::array<variant>)"
    )
    return f"CASE WHEN {is_flat_object} THEN try_parse_json({text}) WHEN {starts_with_brace} THEN {parsed_with_sentinel} END"


def pushdown_barrier_sql(**expressions: str) -> str:
    """Return a select-list item that adds the named columns through a single-row generator to block pushdown.

    Catalyst inlines a projected expression into every filter that references it. It cannot do so through a
    generator, so expensive parsing runs once per row no matter how often the result is used.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return f"inline(array(struct({fields})))"
