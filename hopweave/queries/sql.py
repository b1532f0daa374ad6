"""Common table expressions (CTEs) shared by the ``*_SQL`` constants, in DuckDB's dialect."""


def _parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return f"IF(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), TRY_CAST({expr} AS {sql_type}), NULL)"


def _parse_double_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"IF(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _parsed_lines_ctes(name: str, source_sql: str, **fields: str) -> str:
    """Build the CTEs that parse and validate comma-separated lines.

    ``judged_<name>`` holds every line's fields and parse status; ``parsed_<name>`` holds only
    the valid lines.
    """
    select_list = ", ".join(f"{expr} AS {field}" for field, expr in fields.items())
    all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in fields)
    return f"""
judged_{name} AS (
  SELECT *, CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                 WHEN len(f) < {len(fields)} OR list_contains(f[1:{len(fields)}], '') THEN 'missing'
                 WHEN {all_not_null} THEN 'good' ELSE 'bad_number' END AS verdict
  FROM (SELECT *, {select_list} FROM (SELECT *, string_split(line, ',') AS f FROM {source_sql}))),
parsed_{name} AS (SELECT * FROM judged_{name} WHERE verdict = 'good')"""


def _matrix_ctes(name: str) -> str:
    return f"""
{name}_entries AS (
  SELECT i, j, v FROM matrix_{name} WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(v)),
{name} AS (SELECT i, j, sum(v) AS v FROM {name}_entries GROUP BY i, j)"""


def nearest_seeds_ctes(
    name: str = "labelled", edges: str = "arcs", seeds: str = "seeds"
) -> str:
    """The nearest of ``seeds`` within eight hops along ``arcs``; needs ``WITH RECURSIVE``."""
    return f"""
{name}_walks(id, centroid, depth) AS (
  SELECT id, id, 0 FROM {seeds}
  UNION
  SELECT dst, centroid, depth + 1 FROM {name}_walks JOIN {edges} ON src = id WHERE depth < 8),
{name} AS (
  SELECT * FROM {name}_walks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth, centroid) = 1)"""


def _seeded_graph_ctes(adjacency_table: str) -> str:
    return f"""
listed AS (SELECT pos, id, adjacent FROM {adjacency_table} WHERE id IS NOT NULL),
arcs AS (
  SELECT * FROM (SELECT id AS src, unnest(adjacent) AS dst FROM listed) WHERE dst IS NOT NULL),
seeds AS (SELECT id FROM listed GROUP BY id ORDER BY min(pos) LIMIT 10)"""


PARSED_MEASUREMENTS = _parsed_lines_ctes(
    "measurements",
    "measurement_lines",
    key_id=_parse_integer_sql("f[1]", "INT"),
    val=_parse_double_sql("f[2]"),
)
PARSED_EMPLOYEES = _parsed_lines_ctes(
    "employees",
    "staff_lines WHERE kind = 'employee'",
    ename="f[1]",
    dno=_parse_integer_sql("f[2]", "INT"),
    address="f[3]",
)
PARSED_DEPARTMENTS = _parsed_lines_ctes(
    "departments",
    "staff_lines WHERE kind = 'department'",
    dname="f[1]",
    dno=_parse_integer_sql("f[2]", "INT"),
)
PARSED_EDGES = _parsed_lines_ctes(
    "edges",
    "edge_lines",
    src=_parse_integer_sql("f[1]"),
    dst=_parse_integer_sql("f[2]"),
)
PARSED_ENTRIES = _parsed_lines_ctes(
    "entries",
    "matrix_lines WHERE side IN ('M', 'N')",
    i=_parse_integer_sql("f[1]"),
    j=_parse_integer_sql("f[2]"),
    v=_parse_double_sql("f[3]"),
)
PARSED_ADJACENCY = f"""
judged_adjacency AS (
  SELECT *, CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                 WHEN list_contains(f, '') THEN 'missing'
                 WHEN list_count(ids) = len(f) THEN 'good' ELSE 'bad_number' END AS verdict
  FROM (SELECT *, [{_parse_integer_sql("x")} FOR x IN f] AS ids
        FROM (SELECT *, string_split(regexp_replace(line, ',$', ''), ',') AS f
              FROM adjacency_lines))),
parsed_adjacency AS (
  SELECT line_id AS pos, ids[1] AS id, ids[2:] AS adjacent
  FROM judged_adjacency WHERE verdict = 'good')"""

EDGES = "edges AS (SELECT * FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
TIMED_EDGES = f"""{EDGES},
timed AS (
  SELECT src, dst, seen_at, CAST(timezone('UTC', seen_at) AS DATE) AS seen_on
  FROM edges WHERE seen_at IS NOT NULL)"""
DEGREES = (
    f"{EDGES}, degrees AS (SELECT src, count(*) AS degree FROM edges GROUP BY src)"
)
NEIGHBOURS = f"""{EDGES},
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
neighbours AS (
  SELECT src AS a, dst AS b FROM edges WHERE src != dst
  UNION SELECT dst, src FROM edges WHERE src != dst)"""

VALID_MEASUREMENTS = "readings AS (SELECT * FROM measurements WHERE key_id IS NOT NULL AND isfinite(val))"

FACTORS = f"{_matrix_ctes('m')}, {_matrix_ctes('n')}"
PRODUCT = f"""{FACTORS},
product AS (
  SELECT m.i, n.j, count(*) AS n_terms, sum(m.v * n.v) AS v
  FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)"""

SEEDED_GRAPH = _seeded_graph_ctes("adjacency_lists")
LABELLED_GRAPH = f"{SEEDED_GRAPH}, {nearest_seeds_ctes()}"
LABELLED_BY_HUB = f"""
hubs AS (SELECT src AS id FROM arcs GROUP BY src ORDER BY count(*) DESC, src LIMIT 10),
{nearest_seeds_ctes("by_hub", seeds="hubs")}"""
LABELLED_TEXT_GRAPH = f"{PARSED_ADJACENCY}, {_seeded_graph_ctes('parsed_adjacency')}, {nearest_seeds_ctes()}"
LABELLED_ARCS = f"""{LABELLED_GRAPH},
labelled_arcs AS (
  SELECT src, dst, s.centroid AS src_centroid, d.centroid AS dst_centroid
  FROM arcs LEFT JOIN labelled s ON s.id = src LEFT JOIN labelled d ON d.id = dst)"""
