"""DuckDB SQL queries for the outputs of the ingestion jobs."""

from wardlight.plans.common_sql import INTEGER_COLUMNS, LABEL_EXPR, render_per_column
from wardlight.schema import ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",][^,]*|),"""
_SPLIT_FIELDS_EXPR = f"""CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})+') THEN list_transform(
    regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
    lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
) END"""

_NULL_TOKENS = """('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
    '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_STRING_PROJECTION = ", ".join(
    f"CASE WHEN fields[{i}] NOT IN {_NULL_TOKENS} THEN fields[{i}] END AS {name}"
    for i, name in enumerate(ENCOUNTER_COLUMNS, start=1)
)
_CASTS = {
    f.name: f"try_cast({f.name} AS {f.dataType.simpleString()})"
    for f in ENCOUNTER_SCHEMA
}
_HAS_INVALID_INTEGER = " OR ".join(
    f"({name} IS NOT NULL AND (NOT regexp_full_match({name}, '[+-]?[0-9]+') OR {cast} IS NULL))"
    for name, cast in _CASTS.items()
    if name in INTEGER_COLUMNS
)
_TYPED_PROJECTION = ", ".join(
    f"CASE WHEN status = 'ok' THEN {cast} END AS {name}"
    for name, cast in _CASTS.items()
)

_PARSED_CTE = f"""
    split_lines AS (SELECT *, {_SPLIT_FIELDS_EXPR} AS fields FROM extract_lines WHERE line_no > 1),
    texts AS (SELECT *, {_STRING_PROJECTION} FROM split_lines),
    judged_lines AS (
        SELECT *, CASE
            WHEN file_id NOT IN (
                SELECT file_id FROM extract_lines
                WHERE line_no = 1 AND line_text = '{",".join(ENCOUNTER_COLUMNS)}'
            ) THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM 50 THEN 'bad_field_count'
            WHEN {_HAS_INVALID_INTEGER} THEN 'bad_integer'
            WHEN encounter_id IS NULL THEN 'no_id'
            ELSE 'ok' END AS status
        FROM texts
    ),
    parsed AS (SELECT file_id, line_no, status, {_TYPED_PROJECTION}, exported_at FROM judged_lines)"""

PARSED_LINES = f"WITH {_PARSED_CTE} SELECT * EXCLUDE (exported_at) FROM parsed"

LATEST_ENCOUNTERS = f"""
WITH {_PARSED_CTE}
SELECT {render_per_column("@", ENCOUNTER_COLUMNS)}, file_id, line_no, exported_at FROM parsed WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY encounter_id ORDER BY exported_at DESC, file_id DESC, line_no DESC
) = 1"""

SPLIT_CLASS_BALANCE = f"""
WITH classes AS (
    SELECT readmitted, {LABEL_EXPR} AS label, count(*) AS size, sum(count(*)) OVER () AS total
    FROM ({LATEST_ENCOUNTERS}) WHERE {LABEL_EXPR} IS NOT NULL GROUP BY readmitted
), quotas AS (
    SELECT *, (total + 4) // 5 AS places, places * size // total AS whole FROM classes
), test AS (
    SELECT readmitted, size, whole + (
        row_number() OVER (ORDER BY places * size % total DESC, label)
            <= places - sum(whole) OVER ()
    )::INT AS n
    FROM quotas
)
SELECT dataset, readmitted, n::BIGINT AS n,
    100 * n / sum(n) OVER (PARTITION BY dataset) AS percentage
FROM (
    SELECT 'test' AS dataset, readmitted, n FROM test
    UNION ALL SELECT 'train', readmitted, size - n FROM test
) WHERE n > 0"""

HEADER_DRIFT = f"""
WITH files AS (
    SELECT file_id, count(*) FILTER (line_no > 1) AS data_lines,
        coalesce(string_split(nullif(max(line_text) FILTER (line_no = 1), ''), ','), []) AS found,
        {list(ENCOUNTER_COLUMNS)} AS expected
    FROM extract_lines GROUP BY file_id
)
SELECT file_id,
    list_sort([name FOR name IN expected IF name NOT IN found]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN found IF name NOT IN expected])) AS extra_columns,
    [name FOR name IN ['encounter_id', 'patient_nbr', 'readmitted'] IF name NOT IN found]
        AS missing_required,
    found = expected AS is_aligned, data_lines
FROM files"""

CODE_LISTS = f"""
WITH pairs AS (
    SELECT line_no, fields[1] AS key, fields[2] AS text
    FROM (SELECT line_no, {_SPLIT_FIELDS_EXPR} AS fields FROM codebook_lines)
), listed AS (
    SELECT *, last_value(CASE WHEN text = 'description' THEN key END IGNORE NULLS)
        OVER (ORDER BY line_no) AS code_column
    FROM pairs
)
SELECT code_column, try_cast(key AS INT) AS code,
    nullif(nullif(trim(text, ' '), ''), 'NULL') AS description
FROM listed
WHERE code_column IS NOT NULL AND text IS DISTINCT FROM 'description'
    AND regexp_full_match(key, '[+-]?[0-9]+') AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code_column, code ORDER BY line_no) = 1"""

_DESCRIPTION_LOOKUP = """coalesce(
    (SELECT description FROM codes WHERE code_column = '@_id' AND code = @_id), 'Unknown'
) AS @"""
DECODED_ADMISSIONS = f"""
WITH codes AS ({CODE_LISTS})
SELECT encounter_id,
    {render_per_column(_DESCRIPTION_LOOKUP, ["admission_type", "discharge_disposition", "admission_source"])}
FROM encounters"""
