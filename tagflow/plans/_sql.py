"""Fragments of the DuckDB reference SQL that state what the jobs compute.

The jobs never run this SQL; tests run it with DuckDB over the same tables
and compare results, as an independent statement of each job's meaning.
"""


def trim(x: str) -> str:
    """Strip leading and trailing characters with code point at most 32."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def as_double(x: str) -> str:
    """Trimmed plain-decimal text as DOUBLE, else NULL."""
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END)"


def as_int(x: str) -> str:
    """Trimmed integer text as INTEGER, else NULL."""
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def as_bigint(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


# Attempt rows without header rows.
ATTEMPTS = "(SELECT * FROM debit_attempts WHERE mios_trans_code IS DISTINCT FROM 'MIOS_TRANS_CODE')"
# Attempt rows without header rows, exact re-deliveries (same row counter) collapsed.
UNIQUE_ATTEMPTS = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mios_trans_code) AS rn__ FROM debit_attempts "
    "WHERE mios_trans_code IS DISTINCT FROM 'MIOS_TRANS_CODE') WHERE rn__ = 1)"
)


def dictionary(table: str) -> str:
    """Stored dictionary lines parsed into typed rows."""
    body = trim("line")
    inner = f"regexp_replace(regexp_replace({body}, '^\\[', ''), '\\]$', '')"

    def f(i: int) -> str:
        return trim(f"split_part({inner}, ',', {i})")

    return (
        f"(SELECT {as_bigint(f(1))} AS id, {as_bigint(f(2))} AS tag_code, {f(3)} AS tag_value, {f(4)} AS tag_name, "
        f"{as_bigint(f(5))} AS parent_tag_code, {f(6)} AS parent_tag_name, {f(7)} AS tag_desc "
        f"FROM {table} WHERE NOT contains(line, 'TAG_CODE') AND {body} <> '')"
    )


def feature_spec(table: str = "feature_spec") -> str:
    """Spec lines parsed: seq (file order), position, column_name (upper), parent, parent_name."""
    def part(i: int) -> str:
        return f"split_part(line, ':', {i})"

    return (
        f"(SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS seq, {as_int(part(1))} AS position, "
        f"upper({trim(part(2))}) AS column_name, {as_bigint(part(3))} AS parent, {trim(part(4))} AS parent_name "
        f"FROM {table} WHERE NOT contains(line, 'feature_col_index') AND {trim('line')} <> '')"
    )


def fixed_tags(table: str = "fixed_tags") -> str:
    """Hand-written tag lines parsed, seq in file order, text fields as written."""
    line = "regexp_replace(line, '\\r$', '')"

    def part(i: int) -> str:
        return f"split_part({line}, ',', {i})"

    return (
        f"(SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS seq, {as_bigint(part(1))} AS tag_code, "
        f"{part(2)} AS tag_value, {part(3)} AS tag_name, {as_bigint(part(4))} AS parent_tag_code, "
        f"{part(5)} AS parent_tag_name, {part(6)} AS tag_desc FROM {table} WHERE {trim('line')} <> '')"
    )


def range_bounds(value: str) -> tuple[str, str]:
    """(lo, hi) of a 'lo-hi' value with exactly two integer parts, else NULLs."""
    ok = f"(len(string_split({value}, '-')) = 2 AND {as_int(f'split_part({value}, chr(45), 1)')} IS NOT NULL AND {as_int(f'split_part({value}, chr(45), 2)')} IS NOT NULL)"
    lo = f"(CASE WHEN {ok} THEN {as_int(f'split_part({value}, chr(45), 1)')} END)"
    hi = f"(CASE WHEN {ok} THEN {as_int(f'split_part({value}, chr(45), 2)')} END)"
    return lo, hi


def spec_values(rows: str) -> str:
    """Distinct trimmed non-empty values of each spec column of ``rows``, with the spec line."""
    return (
        f"(SELECT DISTINCT s.seq, s.parent, s.parent_name, s.column_name, {trim('c.v')} AS value "
        f"FROM (UNPIVOT {rows} ON COLUMNS(*) INTO NAME col VALUE v) c "
        f"JOIN {feature_spec()} s ON upper(c.col) = s.column_name WHERE {trim('c.v')} <> '')"
    )


def tag_matches(cells: str, dictionary_sql: str, spec_sql: str | None = None) -> str:
    """``(rid, id, tag_code, parent_tag_code)`` matches of ``cells(rid, col, v)``.

    Value matches for every spec parent except the exact-age (111000) and
    band (111800) parents; band matches of the exact-age column's integer
    value against the 111800 'lo-hi' tags.
    """
    spec_sql = spec_sql or feature_spec()
    lo, hi = range_bounds("d.tag_value")
    age = as_int("c.v")
    return (
        f"(SELECT c.rid, d.id, d.tag_code, d.parent_tag_code FROM {cells} c "
        f"JOIN {spec_sql} s ON upper(c.col) = s.column_name AND s.parent NOT IN (111000, 111800) "
        f"JOIN {dictionary_sql} d ON d.parent_tag_code = s.parent AND d.tag_value = {trim('c.v')} "
        f"UNION ALL "
        f"SELECT c.rid, d.id, d.tag_code, d.parent_tag_code FROM {cells} c "
        f"JOIN {spec_sql} s ON upper(c.col) = s.column_name AND s.parent = 111000 "
        f"JOIN {dictionary_sql} d ON d.parent_tag_code = 111800 AND {lo} <= {age} AND {age} < {hi})"
    )
