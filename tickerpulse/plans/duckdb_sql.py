"""The same queries stated independently as DuckDB SQL, for checking the Spark jobs.

Each constant is one SELECT over the input tables registered as views under
their own names (posts, screener, post_labels, topic_records, lake_snapshot,
sentiment_loads).  Defaults match the jobs: a run's ``as_of`` is 00:00 UTC of
the day of the newest post, with a 1 day lookback, a 30 s lag, language
'en' and 10 posts per ticker.  The tests compare each job with its SQL.
"""

from __future__ import annotations

from tickerpulse.scoring.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS


def _words(ws) -> str:
    return ", ".join(f"'{w}'" for w in ws)


UTC = "AT TIME ZONE 'UTC'"
MASK = "regexp_replace(regexp_replace({t}, '(^| )@[^ ]+', '\\1@user', 'g'), '(^| )http[^ ]*', '\\1http', 'g')"
ORIGINAL = ("coalesce(len(list_filter({p}.referenced_tweets, lambda r: r.type IN ('replied_to', 'retweeted'))), 0) = 0")
AS_OF = f"(SELECT date_trunc('day', max(created_at {UTC})) FROM posts)"
POST_TOKENS = "regexp_extract_all(regexp_replace(lower({t}), '(^|\\s)(http|@)\\S*', ' ', 'g'), '[a-z0-9]+')"
SYMBOL_TOKENS = "regexp_extract_all(lower(Symbol), '[a-z0-9]+')"
CAP_B = "CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL ELSE printf('%.2f', {c} / 1e9)::DOUBLE END"
BLANK = "nullif({c}, '')"

ELIGIBLE = f"""
eligible AS (
  SELECT DISTINCT p.id, p.text, p.created_at, p.author_id
  FROM posts p
  WHERE p.created_at {UTC} >= {AS_OF} - INTERVAL 1 DAY
    AND p.created_at {UTC} < {AS_OF} - INTERVAL 30 SECOND
    AND p.lang = 'en' AND {ORIGINAL.format(p='p')}
)"""

SYMBOLS = f"""
symbols AS (
  SELECT Symbol, {SYMBOL_TOKENS} AS s FROM screener WHERE len({SYMBOL_TOKENS}) > 0
)"""


def _mentions(name: str, source: str) -> str:
    """CTE ``name`` with (id, Symbol, created_at) pairs of the posts in ``source``."""
    return f"""
{name}_tok AS (
  SELECT DISTINCT id, created_at, {POST_TOKENS.format(t='text')} AS t FROM {source}
),
{name}_pos AS (
  SELECT id, created_at, t, unnest(range(1, len(t) + 1)) AS i FROM {name}_tok
),
{name} AS (
  SELECT DISTINCT x.id, y.Symbol, x.created_at
  FROM {name}_pos x JOIN symbols y
    ON x.t[x.i] = y.s[1] AND x.t[x.i : x.i + len(y.s) - 1] = y.s
)"""


LEXICON = f"""
lex_counts AS (
  SELECT id,
    len(list_filter(w, lambda x: x IN ({_words(NEGATIVE_WORDS)})))::DOUBLE AS ln,
    len(list_filter(w, lambda x: x IN ({_words(POSITIVE_WORDS)})))::DOUBLE AS lp
  FROM (SELECT id, regexp_extract_all(lower(masked_text), '[a-z]+') AS w FROM masked)
),
lexicon AS (
  SELECT id,
    exp(ln - g) / (exp(ln - g) + exp(0.5 - g) + exp(lp - g)) AS p_negative,
    exp(0.5 - g) / (exp(ln - g) + exp(0.5 - g) + exp(lp - g)) AS p_neutral,
    exp(lp - g) / (exp(ln - g) + exp(0.5 - g) + exp(lp - g)) AS p_positive,
    CASE WHEN ln >= 0.5 AND ln >= lp THEN 'Negative' WHEN 0.5 >= lp THEN 'Neutral' ELSE 'Positive' END AS label
  FROM (SELECT *, greatest(ln, 0.5, lp) AS g FROM lex_counts)
)"""

MASKED_ALL = f"""
masked AS (SELECT DISTINCT id, {MASK.format(t='text')} AS masked_text FROM posts)"""

RECENT = f"""
recent AS (
  SELECT Symbol, id, created_at, row_number() OVER (
      PARTITION BY Symbol ORDER BY created_at DESC, id::HUGEINT DESC) AS pos
  FROM eligible_mentions
  QUALIFY pos <= 10
)"""

ELIGIBLE_POSTS_SQL = f"WITH {ELIGIBLE} SELECT * FROM eligible"

TICKER_MENTIONS_SQL = f"WITH {SYMBOLS}, {_mentions('mentions', 'posts')} SELECT * FROM mentions"

RECENT_POSTS_PER_TICKER_SQL = f"""
WITH {ELIGIBLE}, {SYMBOLS}, {_mentions('eligible_mentions', 'eligible')}, {RECENT}
SELECT Symbol, id, created_at, pos::BIGINT AS pos FROM recent"""

MASK_POST_TEXT_SQL = f"WITH {MASKED_ALL} SELECT id, masked_text FROM masked"

LEXICON_LABEL_PROBABILITIES_SQL = f"WITH {MASKED_ALL}, {LEXICON} SELECT * FROM lexicon"

_KEPT_LABELS = f"""
{ELIGIBLE}, {SYMBOLS}, {_mentions('eligible_mentions', 'eligible')}, {RECENT},
masked AS (
  SELECT DISTINCT r.id, {MASK.format(t='e.text')} AS masked_text
  FROM recent r JOIN eligible e ON r.id = e.id
), {LEXICON},
kept AS (
  SELECT r.Symbol, r.id, r.created_at, l.label FROM recent r JOIN lexicon l ON r.id = l.id
)"""

LABEL_COUNTS_PER_STOCK_SQL = f"""
WITH {_KEPT_LABELS}
SELECT Symbol, list_sort(list({{'label': label, 'n': n}})) AS counts
FROM (SELECT Symbol, label, count(*)::BIGINT AS n FROM kept GROUP BY ALL)
GROUP BY Symbol"""

LEXICON_SENTIMENT_RANKING_SQL = f"""
WITH {_KEPT_LABELS},
per_label AS (
  SELECT Symbol, label, count(*) AS n, max(created_at) AS newest_t,
         max_by(id::HUGEINT, (created_at, id::HUGEINT)) AS newest_id
  FROM kept GROUP BY Symbol, label
),
vote AS (
  SELECT Symbol, label AS data FROM per_label
  QUALIFY row_number() OVER (PARTITION BY Symbol ORDER BY n DESC, newest_t DESC, newest_id DESC) = 1
),
scored AS (
  SELECT v.Symbol, {BLANK.format(c='s.Name')} AS Name,
    {CAP_B.format(c="TRY_CAST(nullif(s.Market_Cap, '') AS DOUBLE)")} AS Market_Cap_B,
    {BLANK.format(c='s.Country')} AS Country, {BLANK.format(c='s.Sector')} AS Sector,
    {BLANK.format(c='s.Industry')} AS Indutry, v.data,
    (CASE v.data WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 ELSE -1 END)::BIGINT AS score
  FROM vote v JOIN screener s ON v.Symbol = s.Symbol
)
SELECT *, row_number() OVER (ORDER BY score DESC, Symbol)::BIGINT AS R FROM scored"""

UNMATCHED_BASKET_STOCKS_SQL = f"""
WITH {ELIGIBLE}, {SYMBOLS}, {_mentions('eligible_mentions', 'eligible')}
SELECT Symbol, {BLANK.format(c='Name')} AS Name FROM screener
WHERE Symbol NOT IN (SELECT Symbol FROM eligible_mentions)"""

_QUALIFYING = f"""
qualifying AS (
  SELECT DISTINCT id, text, created_at, author_id FROM posts p
  WHERE p.lang = 'en' AND {ORIGINAL.format(p='p')}
)"""

DAILY_MENTION_COUNTS_SQL = f"""
WITH {_QUALIFYING}, {SYMBOLS}, {_mentions('qm', 'qualifying')}
SELECT CAST(q.created_at {UTC} AS DATE) AS day, m.Symbol,
       count(DISTINCT q.id)::BIGINT AS posts, count(DISTINCT q.author_id)::BIGINT AS authors
FROM qm m JOIN qualifying q ON m.id = q.id
GROUP BY ALL"""

MENTION_SHARE_BY_SECTOR_SQL = f"""
WITH {_QUALIFYING}, {SYMBOLS}, {_mentions('qm', 'qualifying')},
per AS (
  SELECT CAST(m.created_at {UTC} AS DATE) AS day, {BLANK.format(c='s.Sector')} AS Sector, count(*) AS mentions
  FROM qm m JOIN screener s ON m.Symbol = s.Symbol GROUP BY ALL
)
SELECT day, Sector, mentions::BIGINT AS mentions,
       mentions / sum(mentions) OVER (PARTITION BY day) AS share
FROM per"""

TICKER_COOCCURRENCE_SQL = f"""
WITH {SYMBOLS}, {_mentions('mentions', 'posts')}
SELECT a.Symbol AS symbol_a, b.Symbol AS symbol_b, count(DISTINCT a.id)::BIGINT AS posts
FROM mentions a JOIN mentions b ON a.id = b.id AND a.Symbol < b.Symbol
GROUP BY ALL"""

TOP_MENTIONED_TICKERS_SQL = f"""
WITH {SYMBOLS}, {_mentions('mentions', 'posts')},
counts AS (SELECT Symbol, count(DISTINCT id)::BIGINT AS posts FROM mentions GROUP BY Symbol)
SELECT Symbol, posts, row_number() OVER (ORDER BY posts DESC, Symbol)::BIGINT AS rank
FROM counts QUALIFY rank <= 20"""

DEDUPE_POSTS_SQL = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id) = 1"

LATEST_POST_VERSIONS_SQL = """
SELECT chain_id, id, text, created_at, versions FROM (
  SELECT DISTINCT edit_history_tweet_ids[1] AS chain_id, id, text, created_at,
         len(edit_history_tweet_ids)::BIGINT AS versions
  FROM posts)
QUALIFY row_number() OVER (PARTITION BY chain_id ORDER BY versions DESC, id::HUGEINT DESC) = 1"""

LATE_POST_REPORT_SQL = f"""
SELECT DISTINCT id, CAST(created_at {UTC} AS DATE) AS day, created_at, ingested_at,
  floor((epoch_us(ingested_at) - epoch_us(created_at)) / 1000000)::BIGINT AS delay_seconds
FROM posts
WHERE ingested_at {UTC} >= CAST(CAST(created_at {UTC} AS DATE) + 1 AS TIMESTAMP)"""

RESOLVE_QUOTE_CHAINS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT id,
    list_filter(referenced_tweets, lambda r: r.type IN ('quoted', 'retweeted'))[1].id AS target
  FROM posts
  WHERE len(list_filter(referenced_tweets, lambda r: r.type IN ('quoted', 'retweeted'))) > 0
),
walk(id, cur, hops) AS (
  SELECT id, target, 1 FROM edges
  UNION ALL
  SELECT w.id, e.target, w.hops + 1 FROM walk w JOIN edges e ON w.cur = e.id
)
SELECT id, cur AS root_id, hops::BIGINT AS hops FROM walk
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hops DESC) = 1"""

PARSE_SCREENER_SQL = """
WITH t AS (
  SELECT nullif(Symbol, '') AS Symbol, nullif(Name, '') AS Name,
    TRY_CAST(regexp_replace(nullif(Last_Sale, ''), '^\\$', '') AS DOUBLE) AS Last_Sale,
    TRY_CAST(nullif(Net_Change, '') AS DOUBLE) AS Net_Change,
    TRY_CAST(regexp_replace(nullif(Pct_Change, ''), '%$', '') AS DOUBLE) AS Pct_Change,
    TRY_CAST(nullif(Market_Cap, '') AS DOUBLE) AS Market_Cap,
    nullif(Country, '') AS Country,
    TRY_CAST(nullif(IPO_Year, '') AS BIGINT) AS IPO_Year,
    TRY_CAST(nullif(Volume, '') AS BIGINT) AS Volume,
    nullif(Sector, '') AS Sector, nullif(Industry, '') AS Industry,
    s.Last_Sale AS r1, s.Net_Change AS r2, s.Pct_Change AS r3, s.Market_Cap AS r4, s.IPO_Year AS r5, s.Volume AS r6
  FROM screener s
)
SELECT Symbol, Name, Last_Sale, Net_Change, Pct_Change, Market_Cap, Country, IPO_Year, Volume, Sector, Industry,
  NOT (Symbol IS NULL
       OR (coalesce(r1, '') <> '' AND Last_Sale IS NULL) OR (coalesce(r2, '') <> '' AND Net_Change IS NULL)
       OR (coalesce(r3, '') <> '' AND Pct_Change IS NULL) OR (coalesce(r4, '') <> '' AND Market_Cap IS NULL)
       OR (coalesce(r5, '') <> '' AND IPO_Year IS NULL) OR (coalesce(r6, '') <> '' AND Volume IS NULL)) AS valid
FROM t"""

SELECT_STOCK_BASKET_SQL = """
WITH c AS (
  SELECT Symbol, nullif(Country, '') AS Country, TRY_CAST(nullif(Market_Cap, '') AS DOUBLE) AS Market_Cap
  FROM screener
)
SELECT Symbol, Country, Market_Cap,
  row_number() OVER (ORDER BY (Country = 'United States')::INT, Market_Cap DESC, Symbol)::BIGINT AS pick
FROM c WHERE Market_Cap IS NOT NULL AND NOT isnan(Market_Cap) AND Market_Cap > 50000000 AND Country IS NOT NULL
QUALIFY pick <= 40"""

HUMAN_LABEL_MAJORITY_SQL = """
WITH v AS (
  SELECT post_id, annotator_id, labelled_at,
    CASE lower(trim(label)) WHEN 'negative' THEN 'Negative' WHEN 'neutral' THEN 'Neutral'
                            WHEN 'positive' THEN 'Positive' END AS label
  FROM post_labels
),
one AS (
  SELECT post_id, annotator_id, label FROM v WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id, annotator_id ORDER BY labelled_at DESC, label) = 1
),
per AS (SELECT post_id, label, count(*) AS n FROM one GROUP BY ALL),
ranked AS (
  SELECT post_id, label, n, sum(n) OVER (PARTITION BY post_id) AS votes,
    row_number() OVER (PARTITION BY post_id ORDER BY n DESC) AS k,
    count(*) FILTER (WHERE TRUE) OVER (PARTITION BY post_id, n) AS same_n,
    max(n) OVER (PARTITION BY post_id) AS top
  FROM per
)
SELECT post_id, votes::BIGINT AS votes,
  CASE WHEN same_n > 1 THEN NULL ELSE label END AS majority, (n / votes)::DOUBLE AS agreement
FROM ranked WHERE k = 1"""

_SCORE = "CASE data WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 WHEN 'Negative' THEN -1 END"
_DAY_SCORES = f"""
day_scores AS (
  SELECT load_date, Symbol,
    max({_SCORE}) AS score,
    max(Market_Cap_B) AS Market_Cap_B,
    arg_max_null(Sector, ({_SCORE}, coalesce(Sector, ''))) FILTER (WHERE data IS NOT NULL) AS Sector,
    arg_max_null(Country, ({_SCORE}, coalesce(Country, ''))) FILTER (WHERE data IS NOT NULL) AS Country
  FROM sentiment_loads GROUP BY load_date, Symbol HAVING count(data) > 0
),
ranks AS (
  SELECT *, row_number() OVER (PARTITION BY load_date ORDER BY score DESC, Symbol)::BIGINT AS R
  FROM day_scores WHERE score IS NOT NULL
)"""

SENTIMENT_DISTRIBUTION_BY_DAY_SQL = """
SELECT load_date, data, count(*)::BIGINT AS n_rows, count(DISTINCT Symbol)::BIGINT AS n_symbols
FROM sentiment_loads GROUP BY ALL"""

COUNTRY_SENTIMENT_SUMMARY_SQL = f"""
WITH {_DAY_SCORES}
SELECT Country, count(*) FILTER (WHERE score = 1)::BIGINT AS positive,
  count(*) FILTER (WHERE score = 0)::BIGINT AS neutral, count(*) FILTER (WHERE score = -1)::BIGINT AS negative
FROM ranks GROUP BY Country"""

SECTOR_SENTIMENT_BY_DAY_SQL = f"""
WITH {_DAY_SCORES}
SELECT load_date, Sector, count(*)::BIGINT AS symbols, avg(score)::DOUBLE AS avg_score
FROM ranks GROUP BY load_date, Sector"""

RANK_CHANGES_DAY_OVER_DAY_SQL = f"""
WITH {_DAY_SCORES}
SELECT a.load_date, a.Symbol, a.R, b.R AS prev_R, (b.R - a.R)::BIGINT AS change
FROM ranks a JOIN ranks b ON a.Symbol = b.Symbol AND b.load_date = a.load_date - 1"""

TOP_RANKED_PER_DAY_SQL = f"""
WITH {_DAY_SCORES}
SELECT load_date, Symbol, score::BIGINT AS score, R FROM ranks WHERE R <= 10"""

UPSERT_DAILY_SCORES_SQL = f"""
WITH {_DAY_SCORES}
SELECT load_date, Symbol, score::BIGINT AS score,
  CASE score WHEN 1 THEN 'Positive' WHEN 0 THEN 'Neutral' WHEN -1 THEN 'Negative' END AS data, Market_Cap_B
FROM ranks"""

ROLLING_SENTIMENT_7D_SQL = f"""
WITH {_DAY_SCORES}
SELECT a.Symbol, a.load_date, a.score::BIGINT AS score, count(b.score)::BIGINT AS days, avg(b.score)::DOUBLE AS avg_7d
FROM ranks a JOIN ranks b ON a.Symbol = b.Symbol AND b.load_date BETWEEN a.load_date - 6 AND a.load_date
GROUP BY a.Symbol, a.load_date, a.score"""

SHAPE_WAREHOUSE_ROWS_SQL = f"""
SELECT Symbol, Name, {CAP_B.format(c='Market_Cap')} AS Market_Cap_B, Country, Sector, Indutry FROM lake_snapshot"""

VALIDATE_LAKE_SNAPSHOT_SQL = """
SELECT Symbol, problem, count(*)::BIGINT AS rows FROM (
  SELECT Symbol, 'null_data' AS problem FROM lake_snapshot WHERE data IS NULL
  UNION ALL SELECT Symbol, 'empty_data' FROM lake_snapshot WHERE len(data) = 0
  UNION ALL SELECT Symbol, 'null_text' FROM lake_snapshot WHERE len(list_filter(data, lambda t: t IS NULL)) > 0
  UNION ALL SELECT Symbol, 'no_cap' FROM lake_snapshot WHERE Market_Cap IS NULL OR isnan(Market_Cap)
  UNION ALL SELECT Symbol, 'no_descriptor' FROM lake_snapshot
    WHERE Name IS NULL OR Country IS NULL OR Sector IS NULL OR Indutry IS NULL
) GROUP BY ALL"""

SCORE_SENTIMENT_TABLE_SQL = """
SELECT *, (CASE data WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 ELSE -1 END)::BIGINT AS score
FROM sentiment_loads WHERE load_date = (SELECT max(load_date) FROM sentiment_loads)"""

READ_TOPIC_VALUES_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS value FROM topic_records WHERE topic = 'twitter_topic'"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT topic, decode(value) AS value, count(*)::BIGINT AS copies, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM topic_records GROUP BY topic, value HAVING count(*) > 1"""

HUMAN_LABEL_RANKING_SQL = f"""
WITH {ELIGIBLE}, {SYMBOLS}, {_mentions('eligible_mentions', 'eligible')},
maj AS ({HUMAN_LABEL_MAJORITY_SQL}),
kept AS (
  SELECT m.Symbol, m.id, m.created_at, j.majority AS label
  FROM eligible_mentions m JOIN maj j ON m.id = j.post_id WHERE j.majority IS NOT NULL
),
per_label AS (
  SELECT Symbol, label, count(*) AS n, max((created_at, id::HUGEINT)) AS newest FROM kept GROUP BY ALL
),
vote AS (
  SELECT Symbol, label AS data FROM per_label
  QUALIFY row_number() OVER (PARTITION BY Symbol ORDER BY n DESC, newest DESC) = 1
),
scored AS (
  SELECT v.Symbol, v.data, (SELECT count(*) FROM kept k WHERE k.Symbol = v.Symbol)::BIGINT AS posts,
    (CASE v.data WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 ELSE -1 END)::BIGINT AS score
  FROM vote v
)
SELECT *, row_number() OVER (ORDER BY score DESC, Symbol)::BIGINT AS R FROM scored"""


def _lexicon_label(masked: str) -> str:
    """The word-list label of an already masked text expression."""
    runs = f"regexp_extract_all(lower({masked}), '[a-z]+')"
    neg = f"len(list_filter({runs}, lambda x: x IN ({_words(NEGATIVE_WORDS)})))"
    pos = f"len(list_filter({runs}, lambda x: x IN ({_words(POSITIVE_WORDS)})))"
    return (f"CASE WHEN {neg} >= 0.5 AND {neg} >= {pos} THEN 'Negative' "
            f"WHEN 0.5 >= {pos} THEN 'Neutral' ELSE 'Positive' END")


MASKED_LAKE_TEXTS_SQL = f"""
SELECT Symbol, list_transform(data, lambda t: {MASK.format(t='t')}) AS data,
       Name, Market_Cap, Country, Sector, Indutry
FROM lake_snapshot"""

CLASSIFY_LAKE_ROWS_LEXICON_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, * FROM lake_snapshot),
pos AS (SELECT rid, unnest(range(1, len(data) + 1)) AS i, data FROM rows),
lab AS (
  SELECT rid, i, {_lexicon_label(MASK.format(t='data[i]'))} AS label FROM pos WHERE data[i] IS NOT NULL
),
per AS (SELECT rid, label, count(*) AS n, min(i) AS first FROM lab GROUP BY rid, label),
vote AS (
  SELECT rid, label FROM per QUALIFY row_number() OVER (PARTITION BY rid ORDER BY n DESC, first) = 1
)
SELECT r.Symbol, r.Name, {CAP_B.format(c='r.Market_Cap')} AS Market_Cap_B, r.Country, r.Sector, r.Indutry,
       v.label AS data
FROM rows r LEFT JOIN vote v ON r.rid = v.rid"""

PUBLISH_STOCK_MESSAGES_SQL = """
SELECT nullif(Symbol, '') AS Symbol, nullif(Name, '') AS Name, nullif(Last_Sale, '') AS Last_Sale,
  TRY_CAST(nullif(Net_Change, '') AS DOUBLE) AS Net_Change, nullif(Pct_Change, '') AS Pct_Change,
  TRY_CAST(nullif(Market_Cap, '') AS DOUBLE) AS Market_Cap, nullif(Country, '') AS Country,
  TRY_CAST(nullif(IPO_Year, '') AS DOUBLE) AS IPO_Year, TRY_CAST(nullif(Volume, '') AS BIGINT) AS Volume,
  nullif(Sector, '') AS Sector, nullif(Industry, '') AS Industry
FROM screener"""

_BUNDLE_ELEMENT = ("{'text': i.text, 'edit_history_tweet_ids': to_json(i.edit_history_tweet_ids)::VARCHAR, "
                   "'created_at': strftime(i.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), "
                   "'id': i.id}")

COLLECT_POST_BUNDLES_SQL = f"""
WITH {ELIGIBLE}, {SYMBOLS}, {_mentions('eligible_mentions', 'eligible')}, {RECENT},
info AS (SELECT DISTINCT id, text, edit_history_tweet_ids, created_at FROM posts)
SELECT r.Symbol AS ticker, list({_BUNDLE_ELEMENT} ORDER BY r.pos) AS data
FROM recent r JOIN info i ON r.id = i.id
GROUP BY r.Symbol"""

# Qualifying posts with the day whose run window [D, D+1 - 30 s) holds them.
_DAILY = f"""
daily AS (
  SELECT DISTINCT p.id, p.text, p.created_at, p.ingested_at, p.edit_history_tweet_ids,
         CAST(p.created_at {UTC} AS DATE) AS day
  FROM posts p
  WHERE p.lang = 'en' AND {ORIGINAL.format(p='p')}
    AND p.created_at {UTC} < CAST(CAST(p.created_at {UTC} AS DATE) + 1 AS TIMESTAMP) - INTERVAL 30 SECOND
)"""

REFRESH_LATE_DAYS_SQL = f"""
WITH {_DAILY},
late AS (SELECT * FROM daily WHERE ingested_at {UTC} >= CAST(day + 1 AS TIMESTAMP)),
{SYMBOLS[1:]}, {_mentions('late_mentions', 'late')}
SELECT l.day, count(DISTINCT l.id)::BIGINT AS late_posts, count(DISTINCT m.Symbol)::BIGINT AS symbols
FROM late l JOIN late_mentions m ON l.id = m.id
GROUP BY l.day"""

_DAILY_RECENT = f"""
{_DAILY}, {SYMBOLS}, {_mentions('daily_mentions', 'daily')},
recent AS (
  SELECT d.day, m.Symbol, m.id, m.created_at, row_number() OVER (
      PARTITION BY d.day, m.Symbol ORDER BY m.created_at DESC, m.id::HUGEINT DESC) AS pos
  FROM daily_mentions m JOIN (SELECT DISTINCT id, day FROM daily) d ON m.id = d.id
  QUALIFY pos <= 10
)"""

DAILY_LEXICON_BACKFILL_SQL = f"""
WITH {_DAILY_RECENT},
texts AS (SELECT DISTINCT id, text FROM daily),
kept AS (
  SELECT r.day, r.Symbol, r.id, r.created_at, {_lexicon_label(MASK.format(t='t.text'))} AS label
  FROM recent r JOIN texts t ON r.id = t.id
),
per_label AS (
  SELECT day, Symbol, label, count(*) AS n, max((created_at, id::HUGEINT)) AS newest FROM kept GROUP BY ALL
),
vote AS (
  SELECT day, Symbol, label AS data FROM per_label
  QUALIFY row_number() OVER (PARTITION BY day, Symbol ORDER BY n DESC, newest DESC) = 1
),
scored AS (
  SELECT v.day, v.Symbol, {BLANK.format(c='s.Name')} AS Name,
    {CAP_B.format(c="TRY_CAST(nullif(s.Market_Cap, '') AS DOUBLE)")} AS Market_Cap_B,
    {BLANK.format(c='s.Country')} AS Country, {BLANK.format(c='s.Sector')} AS Sector,
    {BLANK.format(c='s.Industry')} AS Indutry, v.data,
    (CASE v.data WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 ELSE -1 END)::BIGINT AS score
  FROM vote v JOIN screener s ON v.Symbol = s.Symbol
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, Symbol)::BIGINT AS R FROM scored"""

STREAM_DAILY_POST_BUNDLES_SQL = f"""
WITH {_DAILY_RECENT}
SELECT r.day, r.Symbol AS ticker, list({_BUNDLE_ELEMENT} ORDER BY r.pos) AS data
FROM recent r JOIN (SELECT DISTINCT id, text, edit_history_tweet_ids, created_at FROM daily) i ON r.id = i.id
GROUP BY r.day, r.Symbol"""

STREAM_DEDUPE_POSTS_SQL = "SELECT DISTINCT id, text, created_at, author_id, lang, ingested_at FROM posts"

RANK_SCORES_VIEW_SQL = f"""
SELECT *, row_number() OVER (ORDER BY score DESC, Symbol, Name NULLS FIRST, Market_Cap_B NULLS FIRST,
    Country NULLS FIRST, Sector NULLS FIRST, Indutry NULLS FIRST, data NULLS FIRST)::BIGINT AS R
FROM ({SCORE_SENTIMENT_TABLE_SQL})"""


# Topic records with their text, the text with bare NaN tokens as null, and the
# reason a record is set aside (NULL when usable).
_VERDICT = r"""
topic_text AS (
  SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS text,
         regexp_replace(decode(value), '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS cleaned
  FROM topic_records
),
checked AS (
  SELECT *, json_valid(cleaned) AND rtrim(text) LIKE '%}' AS parses FROM topic_text
),
shaped AS (
  SELECT *, CASE WHEN parses THEN json_type(cleaned) = 'OBJECT' ELSE false END AS is_object FROM checked
),
verdict AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'invalid_json'
         WHEN topic = 'twitter_topic' AND coalesce(json_type(cleaned, '$.ticker'), '') <> 'VARCHAR' THEN 'no_ticker'
         WHEN topic = 'nasdaq_topic' AND coalesce(json_type(cleaned, '$.Symbol'), '') <> 'VARCHAR' THEN 'no_symbol'
    END AS reason,
    CASE WHEN is_object THEN json_type(cleaned, '$.data') END AS data_type,
    CASE WHEN is_object AND json_type(cleaned, '$.data') = 'ARRAY' THEN json_array_length(cleaned, '$.data') END
      AS data_len
  FROM shaped
)"""


def _json_text(doc: str, key: str) -> str:
    """A JSON field read into a string column: strings as themselves, other values as JSON text."""
    t = f"json_type({doc}, '$.{key}')"
    return (f"CASE {t} WHEN 'VARCHAR' THEN json_extract_string({doc}, '$.{key}') WHEN 'NULL' THEN NULL "
            f"ELSE json_extract({doc}, '$.{key}')::VARCHAR END")


def _json_double(key: str) -> str:
    t = f"json_type(cleaned, '$.{key}')"
    return (f"CASE WHEN regexp_matches(text, '\"{key}\"\\s*:\\s*NaN\\s*[,}}\\]]') THEN 'NaN'::DOUBLE "
            f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract_string(cleaned, '$.{key}') AS DOUBLE) END")


def _json_bigint(key: str) -> str:
    t = f"json_type(cleaned, '$.{key}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(cleaned, '$.{key}') AS BIGINT) END")


_BUNDLE_FIELDS = ", ".join(f"'{k}': {_json_text('e', k)}" for k in ("text", "edit_history_tweet_ids",
                                                                      "created_at", "id"))
_BUNDLES = f"""
bundles AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(cleaned, '$.ticker') AS ticker,
    CASE WHEN data_type = 'ARRAY' THEN list_transform(CAST(json_extract(cleaned, '$.data') AS JSON[]),
      lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {{{_BUNDLE_FIELDS}}} END) END AS data
  FROM verdict WHERE topic = 'twitter_topic' AND reason IS NULL
)"""

_STOCK_COLUMNS = ", ".join(
    (_json_double(k) if k in ("Net_Change", "Market_Cap", "IPO_Year")
     else _json_bigint(k) if k == "Volume" else _json_text("cleaned", k)) + f" AS {k}"
    for k in ("Symbol", "Name", "Last_Sale", "Net_Change", "Pct_Change", "Market_Cap", "Country",
              "IPO_Year", "Volume", "Sector", "Industry"))
_STOCKS = f"""
stocks AS (
  SELECT "partition", "offset", "timestamp", value, {_STOCK_COLUMNS}
  FROM verdict WHERE topic = 'nasdaq_topic' AND reason IS NULL
)"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {_VERDICT}
SELECT topic, "partition", "offset", text AS value, reason FROM verdict WHERE reason IS NOT NULL"""

DECODE_POST_BUNDLES_SQL = f"""WITH {_VERDICT}, {_BUNDLES} SELECT "partition", "offset", ticker, data FROM bundles"""

DECODE_STOCK_MESSAGES_SQL = f"""
WITH {_VERDICT}, {_STOCKS}
SELECT "partition", "offset", Symbol, Name, Last_Sale, Net_Change, Pct_Change, Market_Cap, Country, IPO_Year,
       Volume, Sector, Industry
FROM stocks"""

FLATTEN_POST_BUNDLES_SQL = f"""
WITH {_VERDICT}, {_BUNDLES},
items AS (SELECT "partition", "offset", ticker, data, unnest(range(1, len(data) + 1)) AS i FROM bundles)
SELECT "partition", "offset", ticker, i::BIGINT AS pos, data[i].id AS id, data[i].text AS text,
  CASE WHEN regexp_full_match(data[i].created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
       THEN try_strptime(data[i].created_at, '%Y-%m-%dT%H:%M:%S.%gZ') END AS created_at
FROM items"""

TOPIC_RUN_AUDIT_SQL = f"""
WITH {_VERDICT}
SELECT CAST("timestamp" {UTC} AS DATE) AS day, topic, count(*)::BIGINT AS records,
  count(DISTINCT value)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE topic = 'twitter_topic' AND is_object
                   AND (data_type IS NULL OR data_type = 'NULL' OR data_len = 0))::BIGINT AS empty_bundles,
  count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS bad
FROM verdict GROUP BY ALL"""

LATEST_STOCK_ROWS_SQL = f"""
WITH {_VERDICT}, {_STOCKS}
SELECT Symbol, Name, Last_Sale, Net_Change, Pct_Change, Market_Cap, Country, IPO_Year, Volume, Sector, Industry,
       "timestamp" AS updated_at
FROM stocks WHERE Symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Symbol ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

STOCK_DIMENSION_HISTORY_SQL = f"""
WITH {_VERDICT}, {_STOCKS},
firsts AS (
  SELECT * FROM stocks WHERE Symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Symbol, value ORDER BY "timestamp", "partition", "offset") = 1
),
prev AS (
  SELECT *, lag("timestamp") OVER w AS p_ts, lag(Name) OVER w AS p_name, lag(Market_Cap) OVER w AS p_cap,
         lag(Country) OVER w AS p_country, lag(Sector) OVER w AS p_sector, lag(Industry) OVER w AS p_industry
  FROM firsts WINDOW w AS (PARTITION BY Symbol ORDER BY "timestamp", "partition", "offset")
),
starts AS (
  SELECT * FROM prev
  WHERE p_ts IS NULL OR NOT (Name IS NOT DISTINCT FROM p_name AND Market_Cap IS NOT DISTINCT FROM p_cap
    AND Country IS NOT DISTINCT FROM p_country AND Sector IS NOT DISTINCT FROM p_sector
    AND Industry IS NOT DISTINCT FROM p_industry)
)
SELECT Symbol, "timestamp" AS valid_from,
  lead("timestamp") OVER (PARTITION BY Symbol ORDER BY "timestamp", "partition", "offset") AS valid_to,
  Name, Market_Cap, Country, Sector, Industry
FROM starts"""

LAND_LAKE_SNAPSHOT_SQL = f"""
WITH {_VERDICT}, {_BUNDLES}, {_STOCKS}
SELECT b.ticker AS Symbol, list_transform(b.data, lambda e: e.text) AS data, s.Name, s.Market_Cap, s.Country,
       s.Sector, s.Industry AS Indutry
FROM bundles b JOIN stocks s ON b.ticker = s.Symbol"""

RESUME_TOPIC_DRAIN_SQL = f"""
SELECT topic, "partition", "offset", decode(value) AS value FROM topic_records
WHERE "timestamp" {UTC} >= (SELECT date_trunc('day', max("timestamp" {UTC})) FROM topic_records)"""


APPROX_TOP_MENTIONED_TICKERS_SQL = f"""
WITH {SYMBOLS}, {_mentions('mentions', 'posts')},
counts AS (SELECT Symbol, count(*) AS n FROM mentions GROUP BY Symbol)
SELECT Symbol, n::DOUBLE AS mentions FROM counts WHERE n >= 0.01 * (SELECT sum(n) FROM counts)"""


SENTIMENT_FLIP_ALERTS_SQL = f"""
WITH {_DAY_SCORES},
trend AS (
  SELECT a.Symbol, a.load_date, a.score::BIGINT AS score, count(b.score)::BIGINT AS prior_days,
         avg(b.score)::DOUBLE AS prior_avg
  FROM ranks a LEFT JOIN ranks b ON a.Symbol = b.Symbol AND b.load_date BETWEEN a.load_date - 7 AND a.load_date - 1
  GROUP BY a.Symbol, a.load_date, a.score
)
SELECT *, CASE WHEN score = 1 AND prior_avg <= -0.5 THEN 'up' WHEN score = -1 AND prior_avg >= 0.5 THEN 'down' END
  AS direction
FROM trend
WHERE prior_days >= 3
  AND (CASE WHEN score = 1 AND prior_avg <= -0.5 THEN 'up' WHEN score = -1 AND prior_avg >= 0.5 THEN 'down' END)
      IS NOT NULL"""


def duckdb_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "eligible_posts": ELIGIBLE_POSTS_SQL,
        "ticker_mentions": TICKER_MENTIONS_SQL,
        "recent_posts_per_ticker": RECENT_POSTS_PER_TICKER_SQL,
        "mask_post_text": MASK_POST_TEXT_SQL,
        "lexicon_label_probabilities": LEXICON_LABEL_PROBABILITIES_SQL,
        "label_counts_per_stock": LABEL_COUNTS_PER_STOCK_SQL,
        "lexicon_sentiment_ranking": LEXICON_SENTIMENT_RANKING_SQL,
        "unmatched_basket_stocks": UNMATCHED_BASKET_STOCKS_SQL,
        "daily_mention_counts": DAILY_MENTION_COUNTS_SQL,
        "mention_share_by_sector": MENTION_SHARE_BY_SECTOR_SQL,
        "ticker_cooccurrence": TICKER_COOCCURRENCE_SQL,
        "top_mentioned_tickers": TOP_MENTIONED_TICKERS_SQL,
        "dedupe_posts": DEDUPE_POSTS_SQL,
        "latest_post_versions": LATEST_POST_VERSIONS_SQL,
        "late_post_report": LATE_POST_REPORT_SQL,
        "resolve_quote_chains": RESOLVE_QUOTE_CHAINS_SQL,
        "parse_screener": PARSE_SCREENER_SQL,
        "select_stock_basket": SELECT_STOCK_BASKET_SQL,
        "human_label_majority": HUMAN_LABEL_MAJORITY_SQL,
        "sentiment_distribution_by_day": SENTIMENT_DISTRIBUTION_BY_DAY_SQL,
        "country_sentiment_summary": COUNTRY_SENTIMENT_SUMMARY_SQL,
        "sector_sentiment_by_day": SECTOR_SENTIMENT_BY_DAY_SQL,
        "rank_changes_day_over_day": RANK_CHANGES_DAY_OVER_DAY_SQL,
        "top_ranked_per_day": TOP_RANKED_PER_DAY_SQL,
        "upsert_daily_scores": UPSERT_DAILY_SCORES_SQL,
        "rolling_sentiment_7d": ROLLING_SENTIMENT_7D_SQL,
        "shape_warehouse_rows": SHAPE_WAREHOUSE_ROWS_SQL,
        "validate_lake_snapshot": VALIDATE_LAKE_SNAPSHOT_SQL,
        "score_sentiment_table": SCORE_SENTIMENT_TABLE_SQL,
        "read_topic_values": READ_TOPIC_VALUES_SQL,
        "duplicate_message_report": DUPLICATE_MESSAGE_REPORT_SQL,
        "human_label_ranking": HUMAN_LABEL_RANKING_SQL,
        "masked_lake_texts": MASKED_LAKE_TEXTS_SQL,
        "classify_lake_rows_lexicon": CLASSIFY_LAKE_ROWS_LEXICON_SQL,
        "publish_stock_messages": PUBLISH_STOCK_MESSAGES_SQL,
        "collect_post_bundles": COLLECT_POST_BUNDLES_SQL,
        "refresh_late_days": REFRESH_LATE_DAYS_SQL,
        "daily_lexicon_backfill": DAILY_LEXICON_BACKFILL_SQL,
        "staged_lexicon_ranking": LEXICON_SENTIMENT_RANKING_SQL,
        "stream_ticker_mentions": TICKER_MENTIONS_SQL,
        "stream_daily_mention_counts": DAILY_MENTION_COUNTS_SQL,
        "stream_dedupe_posts": STREAM_DEDUPE_POSTS_SQL,
        "stream_daily_post_bundles": STREAM_DAILY_POST_BUNDLES_SQL,
        "rank_scores_view": RANK_SCORES_VIEW_SQL,
        "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
        "decode_post_bundles": DECODE_POST_BUNDLES_SQL,
        "decode_stock_messages": DECODE_STOCK_MESSAGES_SQL,
        "flatten_post_bundles": FLATTEN_POST_BUNDLES_SQL,
        "topic_run_audit": TOPIC_RUN_AUDIT_SQL,
        "latest_stock_rows": LATEST_STOCK_ROWS_SQL,
        "stock_dimension_history": STOCK_DIMENSION_HISTORY_SQL,
        "land_lake_snapshot": LAND_LAKE_SNAPSHOT_SQL,
        "resume_topic_drain": RESUME_TOPIC_DRAIN_SQL,
        "sentiment_flip_alerts": SENTIMENT_FLIP_ALERTS_SQL,
    }
