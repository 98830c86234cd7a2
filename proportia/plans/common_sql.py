"""DuckDB SQL fragments shared by the reference queries."""

NUMERIC_COLUMNS = (
    "golden_score",
    "face_ratio",
    "mouth_nose_ratio",
    "eye_ratio",
    "face_height",
    "face_width",
    "nose_width",
    "mouth_width",
)
SIZE_COLUMNS = NUMERIC_COLUMNS[4:]
RATIO_COLUMNS = NUMERIC_COLUMNS[1:4]
TEXT_COLUMNS = ("filename", "name", "email", "race", "gender", "status")

SPLIT_HASH = "md5('42:' || row_id)"
CATEGORIES = "['Very Far', 'Far', 'Moderate', 'Close', 'Very Close']"


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Render the template once per name, substituting it for every `#`, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def label(expr: str) -> str:
    """Return SQL that trims a string and converts an empty result to null."""
    return f"nullif({trim(expr)}, '')"


def finite_or_null(expr: str) -> str:
    """Return SQL that converts non-finite values to null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def select_complete_rows(*columns: str) -> str:
    """Return a subquery of the measurements where all the given columns are finite."""
    return f"(SELECT * FROM measurements WHERE {expand_template('isfinite(#)', columns, ' AND ')})"


def scale(expr: str) -> str:
    """Return a SQL aggregate for the population standard deviation, or 1 for a constant column."""
    return f"CASE WHEN min({expr}) = max({expr}) THEN 1 ELSE stddev_pop({expr}) END"


def interpolate(sorted_list: str, position: str) -> str:
    """Return SQL that linearly interpolates a sorted list at a fractional zero-based position."""
    low, high = (
        f"{sorted_list}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({low} + ({high} - {low}) * ({position} - floor({position})))"


def edges(relation: str, bins: int) -> str:
    """Return a subquery for the list of score edges that define equal-frequency bins."""
    edge_exprs = [
        interpolate("scores", f"(len(scores) - 1) * {i} / {bins}")
        for i in range(1, bins)
    ]
    sorted_scores = (
        f"SELECT list(golden_score ORDER BY golden_score) AS scores FROM {relation}"
    )
    return f"(SELECT [{', '.join(edge_exprs)}] FROM ({sorted_scores}))"


def score_bin(relation: str, bins: int, comparison: str = "<") -> str:
    """Return SQL for a row's bin index: the number of `edges` below its score."""
    edges_below = f"list_filter({edges(relation, bins)}, lambda edge: edge {comparison} golden_score)"
    return f"len({edges_below})::INTEGER"


def holdout_split_sql(relation: str, divisor: int, draw: str = SPLIT_HASH) -> str:
    """Add `data_split`, which is `test` for the first `ceil(n / divisor)` rows in `draw` order."""
    is_test = (
        f"row_number() OVER (ORDER BY {draw}) <= ceil(count(*) OVER () / {divisor})"
    )
    return f"(SELECT *, if({is_test}, 'test', 'train') AS data_split FROM {relation})"


SCORED_ROWS = select_complete_rows("golden_score")
USABLE_ROWS = select_complete_rows("face_width", "face_height", "golden_score")
TERTILE_ROWS = f"(SELECT *, {score_bin(SCORED_ROWS, 3)} AS tertile FROM {SCORED_ROWS})"

STRATIFIED_ROWS = f"""(
    WITH classed AS MATERIALIZED {TERTILE_ROWS},
    sizes AS (
        SELECT tertile, count(*) AS m, sum(count(*)) OVER () AS n, (n + 3) // 4 AS t
        FROM classed GROUP BY tertile),
    quotas AS (
        SELECT tertile, t * m // n + (
            row_number() OVER (ORDER BY t * m % n DESC, tertile) <= t - sum(t * m // n) OVER ()
        )::INTEGER AS quota
        FROM sizes)
    SELECT classed.*, if(
        row_number() OVER (PARTITION BY tertile ORDER BY {SPLIT_HASH}) <= quota, 'test', 'train'
    ) AS data_split
    FROM classed JOIN quotas USING (tertile))"""

_FINITE_VALUES_TEMPLATE = (
    "SELECT '#' AS column_name, # AS x FROM measurements WHERE isfinite(#)"
)
FINITE_VALUES = (
    f"({expand_template(_FINITE_VALUES_TEMPLATE, NUMERIC_COLUMNS, ' UNION ALL ')})"
)


def stem(filename: str) -> str:
    """Return SQL that strips the last extension from a file name."""
    return rf"regexp_replace({filename}, '(?s)^(.+)\.[^.]+$', '\1')"


def box_stats_sql(relation: str, group_keys: str, position_template: str) -> str:
    """Return a query for the score's box plot statistics per group.

    `position_template` gives the position of quantile `#` among `n` sorted scores.
    """
    q1, q2, q3 = (
        interpolate("scores", position_template.replace("#", p))
        for p in ("0.25", "0.5", "0.75")
    )
    return f"""
    SELECT {group_keys}, n AS row_count, q1, q2, q3,
        least(q1, list_min([x FOR x IN scores IF x >= q1 - reach])) AS low_whisker,
        greatest(q3, list_max([x FOR x IN scores IF x <= q3 + reach])) AS high_whisker,
        len([x FOR x IN scores IF x < q1 - reach OR x > q3 + reach]) AS outliers
    FROM (
        SELECT *, {q1} AS q1, {q2} AS q2, {q3} AS q3, 1.5 * (q3 - q1) AS reach
        FROM (
            SELECT {group_keys}, count(*) AS n, list(golden_score ORDER BY golden_score) AS scores
            FROM {relation} WHERE isfinite(golden_score) AND gender IS NOT NULL GROUP BY ALL))"""
