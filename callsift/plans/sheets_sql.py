"""DuckDB reference queries for the legacy sheet jobs, run against views named after the input tables."""

from callsift.functions.text_sql import lower_sql, strip_sql, words_sql
from callsift.plans.harvest.job import CALL_FIELDS
from callsift.sources.sheets import PLACEHOLDERS

_STRIPPED_COLUMNS_SQL = ", ".join(
    f"{strip_sql(name)} AS {name}" for name in CALL_FIELDS
)
_CLEANED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN {name} NOT IN {('', *PLACEHOLDERS)} THEN {name} END AS {name}"
    for name in CALL_FIELDS
)
_CELLS_CTE = f"""
WITH stripped AS (SELECT DISTINCT sheet_id, row_no, {_STRIPPED_COLUMNS_SQL} FROM sheet_rows),
cells AS (SELECT sheet_id, row_no, {_CLEANED_COLUMNS_SQL}, deadline AS deadline_cell, summary AS summary_cell FROM stripped)"""

SHEET_IMPORT_SQL = f"""{_CELLS_CTE}
SELECT sheet_id, row_no, target_id, saved_at, journal, journal_link, kind, title, link, deadline,
       CASE WHEN deadline IS NOT NULL THEN 'found'
            WHEN deadline_cell IN ('Prazo não encontrado na descrição inicial',
                                   'Não há prazo de submissão claramente definido') THEN 'not_in_card'
            ELSE 'missing' END AS deadline_status,
       summary,
       CASE WHEN summary IS NOT NULL THEN 'found'
            WHEN summary_cell = 'Erro ao acessar o link' THEN 'no_page'
            ELSE 'missing' END AS summary_status,
       details
FROM cells LEFT JOIN sheets USING (sheet_id)
"""

_LATEST_VALUES_SQL = ", ".join(
    f"any_value({name} ORDER BY saved_at DESC, sheet_id DESC, row_no) AS {name}"
    for name in ("journal", "title", "deadline", "summary")
)
CALL_REGISTRY_SQL = f"""{_CELLS_CTE}
SELECT link, {_LATEST_VALUES_SQL}, min(saved_at) AS first_seen, max(saved_at) AS last_seen,
       count(DISTINCT sheet_id) AS n_sheets, count(DISTINCT target_id) AS n_targets
FROM cells JOIN sheets USING (sheet_id)
WHERE link IS NOT NULL
GROUP BY link
"""

SHEET_CHANGES_SQL = f"""{_CELLS_CTE},
entries AS (
    SELECT sheet_id, link, title, deadline FROM cells WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, link ORDER BY row_no) = 1),
pairs AS (
    SELECT sheet_id, lag(sheet_id) OVER (PARTITION BY target_id ORDER BY saved_at, sheet_id) AS previous_sheet_id
    FROM sheets QUALIFY previous_sheet_id IS NOT NULL),
earlier AS (SELECT pairs.*, link, title, deadline FROM pairs JOIN entries ON entries.sheet_id = previous_sheet_id),
later AS (SELECT * FROM pairs JOIN entries USING (sheet_id))
SELECT sheet_id, link, previous_sheet_id,
       CASE WHEN earlier.link IS NULL THEN 'added' WHEN later.link IS NULL THEN 'removed' ELSE 'changed'
       END AS change_type,
       earlier.title AS old_title, later.title AS new_title,
       earlier.deadline AS old_deadline, later.deadline AS new_deadline
FROM earlier FULL JOIN later USING (sheet_id, previous_sheet_id, link)
WHERE change_type <> 'changed' OR old_title IS DISTINCT FROM new_title OR old_deadline IS DISTINCT FROM new_deadline
"""

_MONTH_PATTERN = r"""(?:january|february|march|april|may|june|july|august|september|october|november|december
|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec)\.?""".replace(
    "\n", ""
)
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_GAP = r"[\pZ\x09-\x0d\x85]+"
_DATE_PATTERN = rf"(?:^|\D)((?:{_DAY}{_GAP}{_MONTH_PATTERN}|{_MONTH_PATTERN}{_GAP}{_DAY}),?{_GAP}\d\d\d\d|\d\d\d\d-\d\d-\d\d)(?:\D|$)"
DEADLINE_DATES_SQL = rf"""{_CELLS_CTE},
wordings AS (
    SELECT deadline, count(*) AS n_rows, regexp_extract({lower_sql("deadline")}, '{_DATE_PATTERN}', 1) AS written
    FROM cells WHERE deadline IS NOT NULL GROUP BY deadline)
SELECT deadline,
       CASE WHEN contains(written, '0000') THEN NULL
            WHEN contains(written, '-') THEN try_cast(written AS DATE)
            ELSE try_strptime(concat_ws(' ', regexp_extract(written, '\d+'), regexp_extract(written, '[a-z]{{3}}'),
                                        right(written, 4)), '%d %b %Y')::DATE END AS due_date,
       CASE WHEN due_date IS NOT NULL THEN 'parsed' WHEN written <> '' THEN 'impossible' ELSE 'unreadable'
       END AS outcome,
       n_rows
FROM wordings
"""


def _fold_case_sql(text: str) -> str:
    return f"CASE WHEN ignore_case THEN {lower_sql(text)} ELSE {text} END"


KEYWORD_MATCHES_SQL = f"""{_CELLS_CTE},
titles AS (
    SELECT title, ignore_case, {_fold_case_sql("title")} AS text, count(*) AS n_rows
    FROM (SELECT title, unnest([true, false]) AS ignore_case FROM cells) GROUP BY title, ignore_case),
terms AS (
    SELECT set_id, prefix_only, ignore_case, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
    FROM keyword_sets),
blocks AS (SELECT set_id, ignore_case, unnest(blocked) AS entry FROM keyword_sets),
hits AS (
    SELECT *, strpos(text, {_fold_case_sql("term")}) AS found_at FROM titles JOIN terms USING (ignore_case) WHERE term <> '')
SELECT set_id, title, first(term ORDER BY found_at, place) AS first_term, n_rows
FROM hits
WHERE (found_at = 1 OR found_at > 1 AND NOT prefix_only) AND NOT EXISTS (
    SELECT 1 FROM blocks WHERE blocks.set_id = hits.set_id AND entry <> '' AND contains(text, {_fold_case_sql("entry")}))
GROUP BY set_id, title, n_rows
"""

FREQUENT_TITLE_TERMS_SQL = f"""{_CELLS_CTE}
SELECT word, count(*) AS est_rows
FROM (SELECT unnest(list_distinct({words_sql("title")})) AS word FROM cells)
WHERE length(word) >= 4
GROUP BY word
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""
