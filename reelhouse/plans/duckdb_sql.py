"""Plain-SQL statements of what the catalogue queries return, for DuckDB.

Each constant is a self-contained DuckDB query over the input tables
registered as views under their names (``title_records``, ``title_updates``,
``person_registry``...).  The tests run them next to the Spark jobs and
compare results; they are specifications, not an execution path.
"""

from __future__ import annotations

_MARKER = "'{\"$numberDouble\": \"NaN\"}'"
_TEXT = ["show_id", "type", "title", "director", "cast", "country", "date_added",
         "rating", "duration", "listed_in", "description"]
_RAW = ["show_id", "type", "title", "director", "cast", "country", "date_added",
        "release_year", "rating", "duration", "listed_in", "description"]


def _q(c: str) -> str:
    return f'"{c}"'


_RAW_COLS = ", ".join(_q(c) for c in _RAW)
_NULLED_COLS = ", ".join(
    f"CASE WHEN {_q(c)} = {_MARKER} THEN NULL ELSE {_q(c)} END AS {_q(c)}" if c in _TEXT
    else _q(c) for c in _RAW)

_MONTHS = ("['january','february','march','april','may','june','july','august',"
           "'september','october','november','december']")
_MONTHS3 = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_DATE_RE = "'^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$'"


def date_expr(x: str) -> str:
    """DuckDB expression reading catalogue date text ``x`` as a DATE (or NULL)."""
    t = f"trim({x}, ' ')"
    m = f"lower(regexp_extract({t}, {_DATE_RE}, 1))"
    month = (f"coalesce(nullif(list_position({_MONTHS}, {m}), 0), "
             f"nullif(list_position({_MONTHS3}, {m}), 0))")
    iso = (f"regexp_extract({t}, {_DATE_RE}, 3) || '-' || lpad(CAST({month} AS VARCHAR), 2, '0')"
           f" || '-' || lpad(regexp_extract({t}, {_DATE_RE}, 2), 2, '0')")
    return (f"(CASE WHEN {x} IS NULL OR {x} = {_MARKER} THEN NULL "
            f"WHEN regexp_full_match({t}, {_DATE_RE}) THEN try_cast({iso} AS DATE) END)")


def _tokens(col: str) -> str:
    return (f"list_filter(list_transform(string_split({col}, ','), lambda x: trim(x, ' ')), "
            f"lambda x: x <> '')")


def _key(n: str, pad: int) -> str:
    s = f"CAST({n} AS VARCHAR)"
    return f"('dt' || CASE WHEN length({s}) < {pad} THEN lpad({s}, {pad}, '0') ELSE {s} END)"


# Dimensions: (list column, dimension table, value column, id column, pad, bridge).
_DIMS = [("director", "directors", "director", "director_id", 5, "rt_show_directors"),
         ("cast", "casting", "actor", "actor_id", 6, "rt_show_casting"),
         ("listed_in", "genres", "genres", "genre_id", 3, "rt_show_genres"),
         ("country", "countries", "country", "country_id", 3, "rt_show_countries")]


def model_ctes(source: str = "title_records") -> str:
    """CTEs ``kept``, ``shows``, the four dimensions and the four bridges."""
    kept_where = " AND ".join(f"{_q(c)} IS NOT NULL" for c in _RAW)
    parts = [
        f"nulled AS (SELECT {_NULLED_COLS} FROM {source})",
        f"parsed AS (SELECT * REPLACE ({date_expr('date_added')} AS date_added) FROM nulled)",
        f"kept AS (SELECT * FROM parsed WHERE {kept_where})",
        "shows AS (SELECT DISTINCT trim(show_id, ' ') AS show_id, trim(type, ' ') AS type, "
        "trim(title, ' ') AS title, release_year, date_added, trim(rating, ' ') AS rating, "
        "trim(duration, ' ') AS duration, "
        "regexp_replace(trim(description, ' '), '[\\r\\n]+', ' ', 'g') AS description FROM kept)",
    ]
    for src, table, value, ident, pad, bridge in _DIMS:
        parts.append(f"tok_{table} AS (SELECT DISTINCT trim(show_id, ' ') AS show_id, "
                     f"unnest({_tokens(_q(src))}) AS token FROM kept)")
        parts.append(f"{table} AS (SELECT token AS {_q(value)}, "
                     f"{_key('(dense_rank() OVER (ORDER BY token) - 1)', pad)} AS {ident} "
                     f"FROM (SELECT DISTINCT token FROM tok_{table}))")
        parts.append(f"{bridge} AS (SELECT DISTINCT t.show_id, d.{ident} FROM tok_{table} t "
                     f"JOIN {table} d ON t.token = d.{_q(value)})")
    return "WITH " + ",\n".join(parts)


MODEL = model_ctes()

RAW_COLUMNS_SELECT = _RAW_COLS

REPLACE_NULL_MARKER = f"SELECT {_NULLED_COLS} FROM title_records"

DROP_INCOMPLETE_ROWS = (f"SELECT * FROM ({REPLACE_NULL_MARKER}) WHERE "
                        + " AND ".join(f"{_q(c)} IS NOT NULL" for c in _RAW))

TRIM_STRINGS = "SELECT " + ", ".join(
    f"trim({_q(c)}, ' ') AS {_q(c)}" if c in _TEXT else _q(c) for c in _RAW) + " FROM title_records"

_LIST_CELLS = " UNION ALL ".join(
    f"SELECT show_id, '{c}' AS list_column, {_q(c)} AS cell FROM title_records "
    f"WHERE {_q(c)} IS NOT NULL AND {_q(c)} <> {_MARKER}"
    for c in ["director", "cast", "country", "listed_in"])

EXPLODE_LIST_VALUES = (f"SELECT DISTINCT list_column, unnest({_tokens('cell')}) AS token "
                       f"FROM ({_LIST_CELLS})")

EXPLODE_SHOW_TOKENS = (f"SELECT DISTINCT show_id, list_column, unnest({_tokens('cell')}) AS token "
                       f"FROM ({_LIST_CELLS})")

RAW_TOKEN_SPLIT = (f"SELECT list_column, raw_token, count(*) AS rows FROM ("
                   f"SELECT list_column, unnest(list_distinct(string_split(cell, ','))) AS raw_token "
                   f"FROM ({_LIST_CELLS})) GROUP BY ALL")

PARSE_DATE_ADDED = (f"SELECT show_id, date_added AS date_added_raw, {date_expr('date_added')} "
                    f"AS date_added FROM title_records")

COLLAPSE_DESCRIPTION_NEWLINES = ("SELECT show_id, regexp_replace(description, '[\\r\\n]+', ' ', 'g') "
                                 "AS description FROM title_records")

_AU = "'^([0-9]+) (\\p{L}+)$'"
PARSE_DURATION = (
    "SELECT show_id, duration_raw, "
    "CASE WHEN ok THEN CAST(regexp_extract(t, '^([0-9]+) ', 1) AS INTEGER) END AS amount, "
    "CASE WHEN ok THEN regexp_extract(t, '^[0-9]+ (.*)$', 1) END AS unit FROM ("
    "SELECT show_id, duration AS duration_raw, trim(duration, ' ') AS t, "
    "coalesce(regexp_full_match(trim(duration, ' '), '[0-9]+ \\p{L}+') "
    "AND try_cast(regexp_extract(trim(duration, ' '), '^([0-9]+) ', 1) AS INTEGER) IS NOT NULL, false) "
    "AS ok FROM title_records)")

DEDUPE_RAW_RECORDS = f"SELECT DISTINCT {_RAW_COLS} FROM title_records"

RECORD_OCCURRENCE_NUMBERS = (
    "SELECT show_id, title, description, CAST(row_number() OVER (PARTITION BY show_id ORDER BY "
    + ", ".join(f"{_q(c)} ASC NULLS FIRST" for c in _RAW[1:])
    + ") AS INTEGER) AS occurrence, count(*) OVER (PARTITION BY show_id) AS copies FROM title_records")

RAW_SHOW_ID_DUPLICATES = (
    f"SELECT show_id, count(*) AS copies, (SELECT count(*) FROM (SELECT DISTINCT {_RAW_COLS} "
    f"FROM title_records r2 WHERE r2.show_id = r.show_id)) AS versions FROM title_records r "
    f"GROUP BY show_id HAVING count(*) > 1")

DATA_QUALITY_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({_q(c)}) AS nulls, "
    + (f"count(*) FILTER (WHERE {_q(c)} = {_MARKER}) AS markers, "
       f"count(*) FILTER (WHERE {_q(c)} = '') AS empties, "
       f"count(*) FILTER (WHERE starts_with({_q(c)}, ' ') OR ends_with({_q(c)}, ' ')) AS padded, "
       if c in _TEXT else "0 AS markers, 0 AS empties, 0 AS padded, ")
    + f"count(DISTINCT CAST({_q(c)} AS VARCHAR)) AS distinct_values FROM title_records"
    for c in _RAW)

INVALID_DATE_REPORT = (f"SELECT date_added AS date_added_raw, count(*) AS rows FROM title_records "
                       f"WHERE date_added IS NOT NULL AND date_added <> {_MARKER} "
                       f"AND {date_expr('date_added')} IS NULL GROUP BY date_added")

RATING_DURATION_SWAPS = ("SELECT show_id, rating, duration FROM title_records "
                         "WHERE regexp_full_match(trim(rating, ' '), '[0-9]+ min')")

BUILD_FACT_SHOWS = MODEL + "\nSELECT * FROM shows"

BUILD_DIMENSIONS = MODEL + "\n" + " UNION ALL ".join(
    f"SELECT '{t}' AS dimension, {i} AS id, {_q(v)} AS name FROM {t}" for _, t, v, i, _, _ in _DIMS)

BUILD_BRIDGES = MODEL + "\n" + " UNION ALL ".join(
    f"SELECT '{b}' AS bridge, r.show_id, r.{i} AS member_id, d.{_q(v)} AS member_name "
    f"FROM {b} r JOIN {t} d USING ({i})" for _, t, v, i, _, b in _DIMS)

NORMALIZE_CATALOGUE = MODEL + "\n" + " UNION ALL ".join(
    ["SELECT DISTINCT 'shows' AS table_name, show_id AS row_key, CAST(NULL AS VARCHAR) AS member_key FROM shows"]
    + [f"SELECT '{t}', {i}, {_q(v)} FROM {t}" for _, t, v, i, _, _ in _DIMS]
    + [f"SELECT '{b}', show_id, {i} FROM {b}" for _, _, _, i, _, b in _DIMS])

# names are counted straight from the split lists of the kept rows, without ids
Q1_TOP_ACTORS = MODEL + """
SELECT token AS actor, count(*) AS num_shows_starred FROM tok_casting
GROUP BY token ORDER BY 2 DESC, 1 LIMIT 5"""

_GENRE_YEAR = """genre_year AS (
  SELECT DISTINCT show_id, token AS genres, release_year FROM tok_genres JOIN shows USING (show_id))"""

Q2_GENRE_YEAR_ROLLUP = MODEL + ",\n" + _GENRE_YEAR + """
SELECT genres, release_year, count(*) AS num_shows FROM genre_year
GROUP BY ROLLUP (genres, release_year) ORDER BY genres ASC NULLS LAST, release_year DESC NULLS FIRST"""

Q2B_GENRE_YOY = MODEL + ",\n" + _GENRE_YEAR + """
SELECT genres, release_year, count(*) AS num_shows,
       count(*) - lag(count(*)) OVER (PARTITION BY genres ORDER BY release_year) AS diff_shows_yoy
FROM genre_year GROUP BY genres, release_year ORDER BY genres, release_year DESC"""


def round_mean_sql(total: str, n: str) -> str:
    """Exact half-away-from-zero rounding of total/n to two places, as DOUBLE."""
    return (f"CAST(sign({total}) * ((200 * abs(CAST({total} AS HUGEINT)) + {n}) // (2 * {n})) "
            f"AS DOUBLE) / 100")


Q3_DURATION_BY_RATING = MODEL + f"""
SELECT rating, {round_mean_sql('sum(m)', 'count(m)')} AS avg_duration,
       min(m) AS min_duration, max(m) AS max_duration
FROM (SELECT rating, try_cast(split_part(duration, ' ', 1) AS INTEGER) AS m FROM shows
      WHERE type = 'Movie') GROUP BY rating"""

Q4_TOP_DIRECTORS = MODEL + """
SELECT token AS director, count(*) AS num_shows FROM tok_directors
GROUP BY token ORDER BY 2 DESC, 1 LIMIT 10"""


def _links(table: str) -> str:
    """(show_id, value) of a dimension's bridge rows whose show is in shows."""
    for _, t, v, i, _, b in _DIMS:
        if t == table:
            return (f"(SELECT DISTINCT r.show_id, d.{_q(v)} FROM {b} r JOIN {t} d USING ({i}) "
                    f"WHERE r.show_id IN (SELECT show_id FROM shows))")
    raise KeyError(table)


_YEARS = "(SELECT DISTINCT show_id, release_year FROM shows)"

TITLES_ADDED_PER_MONTH = MODEL + """
SELECT CAST(date_trunc('month', date_added) AS DATE) AS month, type, count(DISTINCT show_id) AS titles
FROM shows GROUP BY ALL"""

CATALOGUE_LAG_YEARS = MODEL + """
SELECT type, CAST(year(date_added) - release_year AS BIGINT) AS lag_years,
       count(DISTINCT show_id) AS titles FROM shows GROUP BY ALL"""

COUNTRY_GENRE_COUNTS = MODEL + f"""
SELECT c.country, g.genres AS genre, count(DISTINCT c.show_id) AS titles
FROM {_links('countries')} c JOIN {_links('genres')} g USING (show_id) GROUP BY ALL"""

TOP_COUNTRIES_PER_YEAR = MODEL + f"""
SELECT * FROM (SELECT release_year, country, titles,
       CAST(rank() OVER (PARTITION BY release_year ORDER BY titles DESC) AS INTEGER) AS rank
FROM (SELECT y.release_year, c.country, count(DISTINCT c.show_id) AS titles
      FROM {_links('countries')} c JOIN {_YEARS} y USING (show_id) GROUP BY ALL)) WHERE rank <= 3"""

ACTOR_CAREER_SPAN = MODEL + f"""
SELECT a.actor, min(y.release_year) AS first_year, max(y.release_year) AS last_year,
       count(DISTINCT a.show_id) AS titles
FROM {_links('casting')} a JOIN {_YEARS} y USING (show_id) GROUP BY a.actor"""

DIRECTOR_MOVIE_DURATION_STATS = MODEL + f"""
SELECT director, count(DISTINCT show_id) AS films, {round_mean_sql('sum(m)', 'count(m)')} AS avg_minutes,
       min(m) AS min_minutes, max(m) AS max_minutes
FROM (SELECT d.director, s.show_id, try_cast(split_part(s.duration, ' ', 1) AS INTEGER) AS m
      FROM shows s JOIN rt_show_directors r USING (show_id) JOIN directors d USING (director_id)
      WHERE s.type = 'Movie') GROUP BY director"""

GENRE_SHARE_PER_YEAR = MODEL + f"""
, gy AS (SELECT DISTINCT y.release_year, g.genres AS genre, g.show_id
         FROM {_links('genres')} g JOIN {_YEARS} y USING (show_id))
SELECT release_year, genre, count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) / (SELECT count(DISTINCT show_id) FROM gy g2
                                   WHERE g2.release_year = gy.release_year) AS share
FROM gy GROUP BY release_year, genre"""

SEASON_COUNT_DISTRIBUTION = MODEL + """
SELECT CAST(regexp_extract(duration, '^([0-9]+) ', 1) AS INTEGER) AS seasons, rating,
       count(DISTINCT show_id) AS titles
FROM shows WHERE type = 'TV Show' AND regexp_matches(duration, '^[0-9]+ ') GROUP BY ALL"""


def _pairs_sql(table: str, a: str, b: str, out: str) -> str:
    v = {"genres": "genres", "countries": "country", "casting": "actor"}[table]
    links = _links(table)
    return (MODEL + f"\nSELECT x.{_q(v)} AS {a}, y.{_q(v)} AS {b}, count(DISTINCT x.show_id) AS {out} "
            f"FROM {links} x JOIN {links} y ON x.show_id = y.show_id AND x.{_q(v)} < y.{_q(v)} "
            f"GROUP BY ALL")


GENRE_COOCCURRENCE = _pairs_sql("genres", "genre_a", "genre_b", "titles")
COUNTRY_PAIR_COPRODUCTIONS = _pairs_sql("countries", "country_a", "country_b", "titles")
COSTAR_PAIRS = f"SELECT * FROM ({_pairs_sql('casting', 'actor_a', 'actor_b', 'shared')}) WHERE shared >= 3"

DIRECTOR_ACTOR_COLLABORATIONS = MODEL + f"""
SELECT d.director, a.actor, count(DISTINCT d.show_id) AS shows
FROM {_links('directors')} d JOIN {_links('casting')} a USING (show_id)
GROUP BY ALL HAVING count(DISTINCT d.show_id) >= 3"""

CAST_SIZE_DISTRIBUTION = MODEL + """
SELECT s.type, coalesce(c.n, 0) AS cast_size, count(DISTINCT s.show_id) AS titles
FROM (SELECT DISTINCT show_id, type FROM shows) s
LEFT JOIN (SELECT show_id, count(DISTINCT actor_id) AS n FROM rt_show_casting GROUP BY show_id) c
USING (show_id) GROUP BY ALL"""

YOY_TITLES_PER_COUNTRY = MODEL + f"""
SELECT country, release_year, count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) - lag(count(DISTINCT show_id)) OVER (PARTITION BY country ORDER BY release_year)
       AS diff_titles
FROM {_links('countries')} c JOIN {_YEARS} y USING (show_id) GROUP BY country, release_year"""

RUNNING_TITLES_BY_DATE_ADDED = MODEL + """
SELECT date_added, added, sum(added) OVER (ORDER BY date_added) AS cumulative
FROM (SELECT date_added, count(DISTINCT show_id) AS added FROM shows GROUP BY date_added)"""

GENRE_RATING_CUBE = MODEL + f"""
SELECT g.genres AS genre, r.rating, grouping(g.genres) = 1 AS genre_total,
       grouping(r.rating) = 1 AS rating_total, count(DISTINCT g.show_id) AS titles
FROM {_links('genres')} g JOIN (SELECT DISTINCT show_id, rating FROM shows) r USING (show_id)
GROUP BY CUBE (g.genres, r.rating)"""

TOP_ACTOR_PER_GENRE = MODEL + f"""
SELECT genre, actor, titles FROM (
  SELECT genre, actor, titles, row_number() OVER (PARTITION BY genre ORDER BY titles DESC, actor) AS n
  FROM (SELECT g.genres AS genre, a.actor, count(DISTINCT g.show_id) AS titles
        FROM {_links('genres')} g JOIN {_links('casting')} a USING (show_id) GROUP BY ALL))
WHERE n = 1"""

DIRECTOR_ALSO_ACTOR = MODEL + f"""
SELECT d.name, d.directed, a.acted FROM
 (SELECT director AS name, count(DISTINCT show_id) AS directed FROM {_links('directors')} GROUP BY 1) d
 JOIN (SELECT actor AS name, count(DISTINCT show_id) AS acted FROM {_links('casting')} GROUP BY 1) a
 USING (name)"""

_EVENTS = "(SELECT DISTINCT ON (change_id) * FROM title_updates)"

DUPLICATE_UPDATE_EVENTS = ("SELECT change_id, count(*) AS copies FROM title_updates "
                           "GROUP BY change_id HAVING count(*) > 1")

MOST_CHANGED_SHOWS = (f"SELECT show_id, count(*) AS changes, max(changed_at) AS last_changed_at "
                      f"FROM {_EVENTS} GROUP BY show_id ORDER BY changes DESC, show_id LIMIT 10")

LATE_UPDATE_REPORT = (f"SELECT change_id, show_id, op, changed_at, received_at, "
                      f"(epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 AS delay_hours "
                      f"FROM {_EVENTS} WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000")

ORPHAN_TITLE_UPDATES = (f"SELECT show_id, count(*) AS changes, count(*) FILTER (WHERE op = 'upsert') "
                        f"AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes, "
                        f"min(changed_at) AS first_changed_at FROM {_EVENTS} "
                        f"WHERE show_id NOT IN (SELECT show_id FROM title_records) GROUP BY show_id")

UPDATE_ARRIVAL_LATENCY = (
    f"SELECT CAST(changed_at AS DATE) AS day, count(*) AS events, "
    f"quantile_disc(d, 0.5) AS p50_seconds, quantile_disc(d, 0.99) AS p99_seconds FROM "
    f"(SELECT changed_at, (epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0 AS d "
    f"FROM {_EVENTS}) GROUP BY 1")

SHOW_CHANGE_HISTORY = (
    f"SELECT show_id, change_id, title, valid_from, valid_to, valid_to IS NULL AS is_current FROM ("
    f"SELECT show_id, change_id, op, title, changed_at AS valid_from, lead(changed_at) OVER "
    f"(PARTITION BY show_id ORDER BY changed_at, change_id) AS valid_to FROM {_EVENTS}) WHERE op = 'upsert'")

_FIELDS = ["type", "title", "director", "cast", "country", "date_added", "release_year",
           "rating", "duration", "listed_in", "description"]

FIELD_CHANGE_COUNTS = (
    "WITH u AS (SELECT *, lag(change_id) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS prev "
    f"FROM {_EVENTS} WHERE op = 'upsert'), p AS (SELECT a.*, " +
    ", ".join(f"b.{_q(c)} AS {_q('o_' + c)}" for c in _FIELDS) +
    " FROM u a JOIN u b ON a.prev = b.change_id) " +
    " UNION ALL ".join(f"SELECT '{c}' AS field, count(*) FILTER (WHERE {_q(c)} IS DISTINCT FROM "
                       f"{_q('o_' + c)}) AS changes FROM p" for c in _FIELDS))

_CREDITS = ("(SELECT DISTINCT show_id, role, unnest(" + _tokens("cell") + ") AS name FROM ("
            "SELECT show_id, 'actor' AS role, \"cast\" AS cell FROM title_records UNION ALL "
            "SELECT show_id, 'director', director FROM title_records) "
            f"WHERE cell IS NOT NULL AND cell <> {_MARKER})")

CREDIT_REGISTRY_LOOKUP = (f"SELECT c.show_id, c.role, c.name, p.person_id FROM {_CREDITS} c LEFT JOIN "
                          "(SELECT full_name, min(person_id) AS person_id FROM person_registry "
                          "GROUP BY full_name) p ON c.name = p.full_name")

UNMATCHED_CREDIT_COUNTS = (f"SELECT role, count(*) AS credits, count(*) FILTER (WHERE person_id IS NULL) "
                           f"AS unmatched, count(DISTINCT name) FILTER (WHERE person_id IS NULL) AS "
                           f"distinct_unmatched FROM ({CREDIT_REGISTRY_LOOKUP}) GROUP BY role")


def name_key_sql(x: str) -> str:
    """NFC, lower case, space runs collapsed, outer spaces removed."""
    return f"trim(regexp_replace(lower(nfc_normalize({x})), ' +', ' ', 'g'), ' ')"


RESOLVE_CREDITS_TO_REGISTRY = f"""
WITH keys AS (
  SELECT {name_key_sql('full_name')} AS k, person_id, true AS is_full FROM person_registry
  UNION ALL
  SELECT {name_key_sql('a')} AS k, person_id, false FROM (SELECT person_id, unnest(aliases) AS a FROM person_registry)),
bykey AS (SELECT k, min(person_id) AS person_id, bool_or(is_full) AS is_full FROM keys GROUP BY k)
SELECT c.show_id, c.role, c.name, b.person_id,
       CASE WHEN b.is_full THEN 'full_name' WHEN b.person_id IS NOT NULL THEN 'alias' END AS matched_by
FROM {_CREDITS} c LEFT JOIN bykey b ON {name_key_sql('c.name')} = b.k"""

NAME_VARIANT_CLUSTERS = MODEL + f"""
, names AS (SELECT DISTINCT name, {name_key_sql('name')} AS name_key FROM
            (SELECT director AS name FROM directors UNION ALL SELECT actor FROM casting)),
links AS (SELECT r.show_id, d.director AS name FROM rt_show_directors r JOIN directors d USING (director_id)
          UNION ALL SELECT r.show_id, a.actor FROM rt_show_casting r JOIN casting a USING (actor_id))
SELECT n.name_key, n.name, (SELECT count(DISTINCT show_id) FROM links l WHERE l.name = n.name) AS shows
FROM names n WHERE n.name_key IN (SELECT name_key FROM names GROUP BY name_key HAVING count(*) > 1)"""

NEAR_DUPLICATE_TITLES = MODEL + f"""
SELECT title_key, type, release_year, list_sort(list(DISTINCT show_id)) AS show_ids,
       count(DISTINCT show_id) AS copies
FROM (SELECT {name_key_sql('title')} AS title_key, type, release_year, show_id FROM shows)
GROUP BY ALL HAVING count(DISTINCT show_id) >= 2"""

CLEANING_STAGE_CHAIN = MODEL + """
, trimmed AS (SELECT trim(show_id, ' ') AS show_id, trim("cast", ' ') AS cell FROM title_records)
SELECT DISTINCT t.show_id, t.token, c.actor_id FROM (
  SELECT DISTINCT show_id, unnest(""" + _tokens("cell") + f""") AS token FROM trimmed
  WHERE cell IS NOT NULL AND cell <> {_MARKER}) t LEFT JOIN casting c ON t.token = c.actor"""

STREAM_DEDUPE_UPDATE_EVENTS = ("SELECT DISTINCT ON (change_id) change_id, show_id, op, new_show_id, "
                               "changed_at, received_at FROM title_updates")

STREAM_HOURLY_CHANGE_COUNTS = ("SELECT date_trunc('hour', changed_at) AS window_start, op, "
                               "count(DISTINCT change_id) AS events FROM title_updates GROUP BY ALL")

SHOWS_LOST_IN_DENORMALIZED_VIEW = MODEL + "\nSELECT show_id, list_sort(list(bridge)) AS missing_bridges FROM (" + \
    " UNION ALL ".join(f"SELECT DISTINCT show_id, '{b}' AS bridge FROM shows WHERE show_id NOT IN "
                       f"(SELECT show_id FROM {b})" for _, _, _, _, _, b in _DIMS) + ") GROUP BY show_id"


def _doc_text(field: str) -> str:
    v = f"json_extract(body, '$.\"{field}\"')"
    return (f"CASE WHEN json_type({v}) = 'OBJECT' AND json_extract_string({v}, '$.\"$numberDouble\"') = 'NaN' "
            f"THEN {_MARKER} ELSE json_extract_string(body, '$.\"{field}\"') END")


def _doc_long(field: str) -> str:
    v = f"json_extract(body, '$.\"{field}\"')"
    return (f"CASE WHEN json_type({v}) = 'OBJECT' THEN try_cast(coalesce("
            f"json_extract_string({v}, '$.\"$numberLong\"'), json_extract_string({v}, '$.\"$numberInt\"'), "
            f"json_extract_string({v}, '$.\"$numberDouble\"')) AS BIGINT) "
            f"ELSE try_cast(json_extract_string(body, '$.\"{field}\"') AS BIGINT) END")


DOCUMENT_SCAN = "SELECT doc_oid, " + ", ".join(
    f"{_doc_long(c) if c == 'release_year' else _doc_text(c)} AS {_q(c)}" for c in _RAW) + \
    " FROM staged_documents"

NORMALIZE_STAGED_DOCUMENTS = model_ctes(f"({DOCUMENT_SCAN})") + "\n" + " UNION ALL ".join(
    ["SELECT DISTINCT 'shows' AS table_name, show_id AS row_key, CAST(NULL AS VARCHAR) AS member_key FROM shows"]
    + [f"SELECT '{t}', {i}, {_q(v)} FROM {t}" for _, t, v, i, _, _ in _DIMS]
    + [f"SELECT '{b}', show_id, {i} FROM {b}" for _, _, _, i, _, b in _DIMS])
