"""Reference SQL for queries whose result plain SQL can state.

Each constant computes the same result as the query of the same name in
``critiq.plans.catalog`` over tables registered as views under their names.
The SQL is written for DuckDB (``QUALIFY``, binary string order) and serves
as an independent statement of the result in tests.
"""

_CURRENT = """
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
"""

_JOINED = _CURRENT + """,
joined AS (
  SELECT cur.*, b.state, b.city, b.name,
         CASE WHEN cur.stars BETWEEN 1 AND 5 THEN cur.stars END AS ustars
  FROM cur JOIN businesses b ON cur.business_id = b.business_id
  WHERE b.state IS NOT NULL)
"""

USEFUL_REVIEW_COUNT_SQL = _CURRENT + "SELECT count(*) FILTER (WHERE useful > 0) AS useful_count FROM cur"

FIVE_STAR_REVIEW_COUNT_SQL = _CURRENT + "SELECT count(*) FILTER (WHERE stars = 5.0) AS five_star_count FROM cur"

LONGEST_REVIEW_TEXT_SQL = _CURRENT + "SELECT CAST(coalesce(max(length(text)), 0) AS INT) AS longest_characters FROM cur"

DISTINCT_REVIEW_USERS_SQL = _CURRENT + "SELECT count(DISTINCT user_id) AS distinct_users FROM cur"

DISTINCT_REVIEWED_BUSINESSES_SQL = _CURRENT + "SELECT count(DISTINCT business_id) AS distinct_businesses FROM cur"

TOP_USERS_BY_REVIEWS_SQL = _CURRENT + """
SELECT user_id, review_count, CAST(rank AS INT) AS rank FROM (
  SELECT user_id, count(*) AS review_count,
         row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
  FROM cur WHERE user_id IS NOT NULL GROUP BY user_id) WHERE rank <= 20
"""

TOP_BUSINESSES_BY_REVIEWS_SQL = _CURRENT + """
SELECT business_id, review_count, CAST(rank AS INT) AS rank FROM (
  SELECT business_id, count(*) AS review_count,
         row_number() OVER (ORDER BY count(*) DESC, business_id) AS rank
  FROM cur WHERE business_id IS NOT NULL GROUP BY business_id) WHERE rank <= 20
"""

REVIEWS_WITH_STATE_SQL = _CURRENT + """
SELECT cur.review_id, cur.user_id, cur.business_id, cur.stars, b.state
FROM cur JOIN businesses b ON cur.business_id = b.business_id
"""

STATE_STARS_REPORT_SQL = _JOINED + """
SELECT state, stars, CAST(row_number() OVER (ORDER BY stars DESC, state) AS INT) AS rank
FROM (SELECT state, avg(ustars) AS stars FROM joined GROUP BY state) WHERE stars IS NOT NULL
"""

TOP_STATES_BY_STARS_SQL = "SELECT * FROM (" + STATE_STARS_REPORT_SQL + ") WHERE rank <= 5"

ORPHAN_REVIEW_BUSINESSES_SQL = _CURRENT + """
SELECT business_id, count(*) AS review_count, min(date) AS first_date, max(date) AS last_date
FROM cur WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id
"""

BUSINESS_REVIEW_STATS_SQL = _CURRENT + """
SELECT business_id, count(*) AS review_count,
       avg(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS mean_stars,
       CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful_total,
       CAST(coalesce(sum(funny), 0) AS BIGINT) AS funny_total,
       CAST(coalesce(sum(cool), 0) AS BIGINT) AS cool_total,
       min(date) AS first_date, max(date) AS last_date
FROM cur WHERE business_id IS NOT NULL GROUP BY business_id
"""

TOP_BUSINESSES_PER_STATE_SQL = _JOINED + """
SELECT state, CAST(rank AS INT) AS rank, business_id, name, review_count FROM (
  SELECT state, business_id, any_value(name) AS name, count(*) AS review_count,
         row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, business_id) AS rank
  FROM joined GROUP BY state, business_id) WHERE rank <= 3
"""

STATE_CITY_REVIEW_ROLLUP_SQL = _JOINED + """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, count(*) AS review_count, avg(ustars) AS mean_stars
FROM joined GROUP BY ROLLUP (state, city)
"""

MONTHLY_STATE_AVERAGE_STARS_SQL = _JOINED + """
SELECT state, strftime(timezone('UTC', date), '%Y-%m') AS month, count(*) AS review_count,
       avg(ustars) AS mean_stars
FROM joined WHERE ustars IS NOT NULL GROUP BY ALL
"""

STATE_FIVE_STAR_SHARE_SQL = _JOINED + """
SELECT state, count(ustars) AS rated, count(*) FILTER (WHERE ustars = 5.0) AS five_star,
       count(*) FILTER (WHERE ustars = 5.0) / count(ustars) AS share
FROM joined GROUP BY state HAVING count(ustars) > 0
"""

USER_VOTE_TOTALS_SQL = _CURRENT + """
SELECT user_id, count(*) AS review_count,
       CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful_total,
       CAST(coalesce(sum(funny), 0) AS BIGINT) AS funny_total,
       CAST(coalesce(sum(cool), 0) AS BIGINT) AS cool_total,
       avg(length(text)) AS mean_text_length
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
"""

REVIEW_STAR_REVISIONS_SQL = """
WITH v AS (
  SELECT review_id, stars, ingested_at,
         row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS first_rank,
         row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS latest_rank
  FROM reviews),
r AS (
  SELECT review_id, count(DISTINCT ingested_at) AS versions,
         max(stars) FILTER (WHERE first_rank = 1) AS first_stars,
         max(stars) FILTER (WHERE latest_rank = 1) AS latest_stars,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS latest_ingested_at
  FROM v GROUP BY review_id)
SELECT * FROM r WHERE versions >= 2 AND first_stars IS DISTINCT FROM latest_stars
"""

REVIEW_RECORDS_VALIDATED_SQL = """
SELECT DISTINCT * FROM reviews
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  AND stars IN (1.0, 2.0, 3.0, 4.0, 5.0)
  AND coalesce(useful, 0) >= 0 AND coalesce(funny, 0) >= 0 AND coalesce(cool, 0) >= 0
"""

CURRENT_REVIEWS_UPSERT_SQL = _CURRENT + "SELECT * FROM cur"

# ---------------------------------------------------------------- ratings

_TRAIN = """
WITH train AS (
  SELECT user_id, business_id, max(stars) AS stars FROM rating_train
  WHERE user_id IS DISTINCT FROM 'user_id' AND stars IS NOT NULL GROUP BY ALL),
test AS (SELECT DISTINCT user_id, business_id FROM rating_test
         WHERE user_id IS DISTINCT FROM 'user_id')
"""

RATING_ROWS_CLEANED_SQL = _TRAIN + "SELECT * FROM train"

TEST_PAIRS_CLEANED_SQL = _TRAIN + """
SELECT user_id, business_id, max(stars) AS stars,
       user_id NOT IN (SELECT user_id FROM train) AS cold_user,
       business_id NOT IN (SELECT business_id FROM train) AS cold_business
FROM rating_test WHERE user_id IS DISTINCT FROM 'user_id' GROUP BY user_id, business_id
"""

USER_DENSE_INDEX_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INT) AS user_index FROM (
  SELECT user_id FROM rating_train WHERE user_id IS DISTINCT FROM 'user_id'
  UNION SELECT user_id FROM rating_test WHERE user_id IS DISTINCT FROM 'user_id')
"""

BUSINESS_DENSE_INDEX_SQL = """
SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INT) AS business_index
FROM (
  SELECT business_id FROM rating_train WHERE user_id IS DISTINCT FROM 'user_id'
  UNION SELECT business_id FROM rating_test WHERE user_id IS DISTINCT FROM 'user_id')
"""

USER_RATING_PROFILES_SQL = _TRAIN + """
SELECT user_id, count(*) AS rating_count, avg(stars) AS mean_stars FROM train GROUP BY 1
"""

BUSINESS_RATING_PROFILES_SQL = _TRAIN + """
SELECT business_id, count(*) AS rating_count, avg(stars) AS mean_stars FROM train GROUP BY 1
"""

CENTERED_TRAIN_RATINGS_SQL = _TRAIN + """
SELECT user_id, business_id, stars,
       count(*) OVER w AS user_count, avg(stars) OVER w AS user_mean,
       stars - avg(stars) OVER w AS deviation,
       (sum(stars) OVER w - stars) / nullif(count(*) OVER w - 1, 0) AS loo_mean
FROM train WINDOW w AS (PARTITION BY user_id)
"""


def _weights_sql(side: str, other: str, needed: str) -> str:
    """Weights for the pairs in CTE ``needed`` (u, v) of ``side`` entities."""
    return f"""
stats_{side} AS (SELECT {side} AS k, count(*) AS n, sum(stars) AS s, avg(stars) AS mu
                 FROM train GROUP BY 1),
cen_{side} AS (SELECT t.{side} AS k, t.{other} AS o, t.stars, st.n * t.stars - st.s AS d,
                      (st.s - t.stars) / nullif(st.n - 1, 0) AS loo
               FROM train t JOIN stats_{side} st ON t.{side} = st.k),
needed_{side} AS ({needed}),
sums_{side} AS (
  SELECT nd.u, nd.v, count(*) AS co, sum(a.d * b.d) AS num,
         sum(a.d * a.d) AS sa, sum(b.d * b.d) AS sb
  FROM needed_{side} nd JOIN cen_{side} a ON a.k = nd.u
  JOIN cen_{side} b ON b.k = nd.v AND b.o = a.o GROUP BY 1, 2),
w_{side} AS (
  SELECT nd.u, nd.v, coalesce(s.co, 0) AS co_rated,
         coalesce(s.num / nullif(sqrt(s.sa) * sqrt(s.sb), 0), 0) AS weight
  FROM needed_{side} nd LEFT JOIN sums_{side} s ON s.u = nd.u AND s.v = nd.v)
"""


_USER_NEEDED = """SELECT DISTINCT te.user_id AS u, tr.user_id AS v FROM test te
  JOIN train tr ON tr.business_id = te.business_id
  WHERE te.user_id IN (SELECT user_id FROM train)"""

_ITEM_NEEDED = """SELECT DISTINCT te.business_id AS u, tr.business_id AS v FROM test te
  JOIN train tr ON tr.user_id = te.user_id
  WHERE te.business_id IN (SELECT business_id FROM train)"""

_USER_W = _TRAIN + "," + _weights_sql("user_id", "business_id", _USER_NEEDED)
_ITEM_W = _TRAIN + "," + _weights_sql("business_id", "user_id", _ITEM_NEEDED)

USER_PAIR_WEIGHTS_SQL = _USER_W + """
SELECT u AS user_id, v AS other_user_id, co_rated, weight FROM w_user_id"""

BUSINESS_PAIR_WEIGHTS_SQL = _ITEM_W + """
SELECT u AS business_id, v AS other_business_id, co_rated, weight FROM w_business_id"""

_USER_CF_BODY = """,
terms AS (
  SELECT te.user_id, te.business_id, sum(w.weight * (c.stars - c.loo)) AS num,
         sum(abs(w.weight)) AS den
  FROM test te JOIN cen_user_id c ON c.o = te.business_id AND c.loo IS NOT NULL
  JOIN w_user_id w ON w.u = te.user_id AND w.v = c.k GROUP BY 1, 2),
pred AS (
  SELECT te.user_id, te.business_id,
         least(greatest(CASE WHEN st.mu IS NULL THEN 3.0
                             WHEN coalesce(t.den, 0) > 0 THEN st.mu + t.num / t.den
                             ELSE st.mu END, 1.0), 5.0) AS prediction
  FROM test te LEFT JOIN stats_user_id st ON st.k = te.user_id
  LEFT JOIN terms t ON t.user_id = te.user_id AND t.business_id = te.business_id)
"""

_ITEM_CF_BODY = """,
terms AS (
  SELECT te.user_id, te.business_id, sum(w.weight * r.stars) AS num,
         sum(abs(w.weight)) AS den
  FROM test te JOIN train r ON r.user_id = te.user_id
  JOIN w_business_id w ON w.u = te.business_id AND w.v = r.business_id AND w.weight > 0.1
  GROUP BY 1, 2),
pred AS (
  SELECT te.user_id, te.business_id,
         least(greatest(CASE WHEN st.mu IS NULL THEN 3.0
                             WHEN coalesce(t.den, 0) > 0 THEN t.num / t.den
                             ELSE st.mu END, 1.0), 5.0) AS prediction
  FROM test te LEFT JOIN stats_business_id st ON st.k = te.business_id
  LEFT JOIN terms t ON t.user_id = te.user_id AND t.business_id = te.business_id)
"""

USER_CF_RATING_PREDICTIONS_SQL = _USER_W + _USER_CF_BODY + "SELECT * FROM pred"

ITEM_CF_RATING_PREDICTIONS_SQL = _ITEM_W + _ITEM_CF_BODY + "SELECT * FROM pred"

_SCORE = """,
truth AS (SELECT user_id, business_id, max(stars) AS stars,
                 user_id NOT IN (SELECT user_id FROM train)
                 OR business_id NOT IN (SELECT business_id FROM train) AS cold
          FROM rating_test WHERE user_id IS DISTINCT FROM 'user_id'
          GROUP BY 1, 2 HAVING max(stars) IS NOT NULL)
SELECT '{method}' AS method, count(*) AS n, sqrt(avg(power(p.prediction - t.stars, 2))) AS rmse,
       count(*) FILTER (WHERE t.cold) AS cold_n
FROM pred p JOIN truth t USING (user_id, business_id)
"""

RATING_PREDICTION_RMSE_SQL = (
    "(" + _USER_W + _USER_CF_BODY + _SCORE.format(method="user_cf") + ") UNION ALL ("
    + _ITEM_W + _ITEM_CF_BODY + _SCORE.format(method="item_cf") + ")")

# ---------------------------------------------------------------- interactions and similarity

_CLEAN = """
WITH ci AS (SELECT DISTINCT user_id, business_id FROM interactions
            WHERE user_id IS DISTINCT FROM 'user_id' AND business_id IS NOT NULL)
"""

INTERACTION_ROWS_CLEANED_SQL = _CLEAN + "SELECT * FROM ci"

USER_BASKETS_SQL = _CLEAN + """
SELECT user_id, list_sort(list(business_id)) AS items, CAST(count(*) AS INT) AS size
FROM ci GROUP BY user_id"""

BUSINESS_BASKETS_SQL = _CLEAN + """
SELECT business_id, list_sort(list(user_id)) AS items, CAST(count(*) AS INT) AS size
FROM ci GROUP BY business_id"""

QUALIFIED_USER_BASKETS_SQL = """
WITH r AS (SELECT user_id, business_id FROM interactions
           WHERE user_id IS DISTINCT FROM 'user_id' AND business_id IS NOT NULL)
SELECT user_id, count(*) AS row_count, list_sort(list(DISTINCT business_id)) AS items,
       CAST(count(DISTINCT business_id) AS INT) AS size
FROM r GROUP BY user_id HAVING count(*) > 5"""

BASKET_ITEM_UNIVERSE_SQL = _CLEAN + "SELECT business_id, count(*) AS support FROM ci GROUP BY 1"

_SIGNATURES = _CLEAN + """,
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS x
      FROM (SELECT DISTINCT user_id FROM ci)),
n AS (SELECT count(*) AS n FROM u),
m AS (SELECT unnest(range(7, 578)) AS a),
primes AS (SELECT a, row_number() OVER (ORDER BY a) AS i FROM m
           WHERE a <> 337 AND NOT EXISTS (
             SELECT 1 FROM range(2, 25) d(d) WHERE d < a AND a % d = 0)),
h AS (SELECT business_id, i, min((a * x + 3) % n) AS v
      FROM ci JOIN u USING (user_id), primes, n GROUP BY business_id, i),
sig AS (SELECT business_id, list(v ORDER BY i) AS signature FROM h GROUP BY business_id)
"""

BUSINESS_MINHASH_SIGNATURES_SQL = _SIGNATURES + "SELECT * FROM sig"

_BANDS = _SIGNATURES + """,
banded AS (SELECT business_id, b AS band, signature[2 * b + 1] AS h0, signature[2 * b + 2] AS h1
           FROM sig, range(0, 51) r(b))
"""

LSH_BAND_BUCKETS_SQL = _BANDS + """
SELECT CAST(band AS INT) AS band, h0, h1, list_sort(list(business_id)) AS business_ids,
       CAST(count(*) AS INT) AS size
FROM banded GROUP BY band, h0, h1 HAVING count(*) >= 2"""

LSH_CANDIDATE_PAIRS_SQL = _BANDS + """
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2,
       CAST(count(*) AS INT) AS bands
FROM banded a JOIN banded b ON a.band = b.band AND a.h0 = b.h0 AND a.h1 = b.h1
WHERE a.business_id < b.business_id GROUP BY 1, 2"""

_EXACT = _CLEAN + """,
sz AS (SELECT business_id, count(*) AS n FROM ci GROUP BY 1),
co AS (SELECT a.business_id AS b1, b.business_id AS b2, count(*) AS common
       FROM ci a JOIN ci b ON a.user_id = b.user_id AND a.business_id < b.business_id
       GROUP BY 1, 2),
exact AS (SELECT b1, b2, common, common / (s1.n + s2.n - common) AS similarity
          FROM co JOIN sz s1 ON s1.business_id = b1 JOIN sz s2 ON s2.business_id = b2
          WHERE common * 2 >= s1.n + s2.n - common)
"""

EXACT_SIMILAR_BUSINESS_PAIRS_SQL = _EXACT + """
SELECT b1 AS business_id_1, b2 AS business_id_2, common, similarity FROM exact"""

# ---------------------------------------------------------------- streaming results

REVIEW_FEED_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM reviews"

STREAM_BUSINESS_RUNNING_STARS_SQL = _CURRENT + """
SELECT business_id, count(*) AS review_count,
       avg(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS mean_stars
FROM cur WHERE business_id IS NOT NULL GROUP BY 1"""

STREAM_STATE_STARS_LIVE_SQL = _JOINED + """
SELECT state, count(*) AS review_count, avg(ustars) AS mean_stars FROM joined GROUP BY 1"""

_FIRST_ARRIVAL = """
WITH first AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1),
f AS (SELECT *, epoch_us(date) AS d_us, epoch_us(ingested_at) AS i_us,
             CAST(floor(epoch_us(date) / 86400000000) AS BIGINT) AS day_no FROM first)
"""

STREAM_DAILY_TOP_BUSINESSES_SQL = _FIRST_ARRIVAL + """
SELECT CAST(DATE '1970-01-01' + CAST(day_no AS INTEGER) AS DATE) AS day, CAST(rank AS INT) AS rank,
       business_id, review_count FROM (
  SELECT day_no, business_id, count(*) AS review_count,
         row_number() OVER (PARTITION BY day_no ORDER BY count(*) DESC, business_id) AS rank
  FROM f WHERE business_id IS NOT NULL AND i_us <= (day_no + 1) * 86400000000 + 48 * 3600000000
  GROUP BY day_no, business_id) WHERE rank <= 10"""

STREAM_LATE_REVIEW_AUDIT_SQL = _FIRST_ARRIVAL + """
SELECT CAST(DATE '1970-01-01' + CAST(day_no AS INTEGER) AS DATE) AS day, count(*) AS reviews,
       count(*) FILTER (WHERE i_us - d_us > 24 * 3600000000) AS late,
       max((i_us - d_us) / 3600000000.0) AS max_delay_hours
FROM f GROUP BY day_no"""

STREAM_FIRST_REVIEW_PER_USER_SQL = """
SELECT user_id, review_id, date, business_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date, review_id, ingested_at) AS rn
  FROM reviews WHERE user_id IS NOT NULL) WHERE rn = 1"""

STREAM_HOURLY_REVIEW_COUNTS_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp((h + 1) * 3600) AS window_end,
       count(DISTINCT review_id) AS review_count
FROM (SELECT review_id, CAST(floor(epoch_us(date) / 3600000000) AS BIGINT) AS h,
             epoch_us(ingested_at) AS i_us FROM reviews)
WHERE i_us <= (h + 1) * 3600000000 + 24 * 3600000000
GROUP BY h"""

# ---------------------------------------------------------------- directory clean-ups

NORMALISED_STATE_STARS_SQL = _CURRENT + """,
nb AS (SELECT business_id, nullif(upper(trim(state)), '') AS state FROM businesses),
j AS (SELECT nb.state, CASE WHEN cur.stars BETWEEN 1 AND 5 THEN cur.stars END AS ustars
      FROM cur JOIN nb ON cur.business_id = nb.business_id WHERE nb.state IS NOT NULL)
SELECT state, stars, CAST(row_number() OVER (ORDER BY stars DESC, state) AS INT) AS rank
FROM (SELECT state, avg(ustars) AS stars FROM j GROUP BY state) WHERE stars IS NOT NULL
"""

CATEGORY_REVIEW_STATS_SQL = _CURRENT + """,
cats AS (SELECT DISTINCT business_id, trim(c) AS category
         FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c
               FROM businesses WHERE categories IS NOT NULL) WHERE trim(c) <> ''),
tot AS (SELECT business_id, count(*) AS n,
               sum(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS s,
               count(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS r
        FROM cur WHERE business_id IS NOT NULL GROUP BY 1)
SELECT category, count(*) AS businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS review_count,
       sum(s) / nullif(sum(r), 0) AS mean_stars
FROM cats LEFT JOIN tot USING (business_id) GROUP BY category
"""

BUSINESS_DIRECTORY_CLEANED_SQL = """
SELECT business_id, trim(name) AS name, trim(city) AS city,
       nullif(upper(trim(state)), '') AS state, nullif(trim(postal_code), '') AS postal_code,
       latitude, longitude, is_open,
       CASE WHEN categories IS NOT NULL THEN list_sort(list_distinct(list_filter(
            list_transform(string_split(categories, ','), lambda c: trim(c)), lambda c: c <> ''))) END
         AS categories,
       attributes.price_range AS price_range, attributes.accepts_cards AS accepts_cards,
       nullif(regexp_replace(lower(trim(attributes.wifi)), '^u?''(.*)''$', '\\1'), '') AS wifi
FROM businesses
"""

_VERSIONS = """
WITH versions AS (
  SELECT * EXCLUDE (ingested_at), row_number() OVER w AS version, ingested_at AS valid_from,
         lead(ingested_at) OVER w AS valid_to, lead(ingested_at) OVER w IS NULL AS is_current
  FROM (SELECT * FROM reviews
        QUALIFY row_number() OVER (PARTITION BY review_id, ingested_at) = 1)
  WINDOW w AS (PARTITION BY review_id ORDER BY ingested_at))
"""

REVIEW_VERSION_HISTORY_SQL = _VERSIONS + """
SELECT review_id, version, valid_from, valid_to, is_current, user_id, business_id, stars,
       useful, funny, cool, text, date
FROM versions
"""

RATING_SHOWN_AT_WRITING_SQL = _VERSIONS + """
SELECT r.review_id, any_value(r.business_id) AS business_id, any_value(r.stars) AS stars,
       count(s.stars) AS shown_count, avg(s.stars) AS shown_mean
FROM versions r LEFT JOIN versions s
  ON s.business_id = r.business_id AND s.stars BETWEEN 1 AND 5
  AND s.valid_from < r.date AND (s.valid_to IS NULL OR s.valid_to >= r.date)
WHERE r.is_current AND r.business_id IS NOT NULL
GROUP BY r.review_id
"""

USER_RETENTION_COHORTS_SQL = _CURRENT + """,
months AS (SELECT DISTINCT user_id, year(date) * 12 + month(date) - 1 AS m FROM cur WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(m) AS f FROM months GROUP BY user_id),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY f)
SELECT printf('%04d-%02d', f // 12, f % 12 + 1) AS cohort_month, m - f AS months_later,
       any_value(n) AS cohort_users, count(*) AS active_users, count(*) / any_value(n) AS retention
FROM months JOIN firsts USING (user_id) JOIN sizes USING (f) GROUP BY f, m
"""

BUSINESS_KEYWORD_PROFILES_SQL = _CURRENT + """,
words AS (
  SELECT business_id, lower(word) AS word, count(*) AS occurrences
  FROM (SELECT business_id, unnest(regexp_extract_all(text, '\\p{L}+')) AS word
        FROM cur WHERE business_id IS NOT NULL)
  GROUP BY ALL),
scored AS (
  SELECT business_id, word, occurrences,
         round(occurrences * ln((SELECT count(DISTINCT business_id) FROM words)
                                / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM words)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS rank,
       word, occurrences, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

NEAREST_RIVAL_BUSINESSES_SQL = """
WITH places AS (
  SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon,
         list_filter(list_transform(string_split(categories, ','), lambda c: trim(c)), lambda c: c <> '') AS names
  FROM businesses
  WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, rival_id) AS rank,
       rival_id, distance_km
FROM (
  SELECT a.business_id, b.business_id AS rival_id,
       round(2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
             + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 3) AS distance_km
FROM places a JOIN places b ON a.business_id <> b.business_id AND list_has_any(a.names, b.names))
QUALIFY rank <= 5
"""

BUSINESS_RECOMMENDATIONS_PER_USER_SQL = """
WITH visits AS (
  SELECT DISTINCT user_id, business_id FROM interactions
  WHERE user_id <> 'user_id' AND business_id IS NOT NULL),
sizes AS (SELECT business_id, count(*) AS n FROM visits GROUP BY business_id),
common AS (
  SELECT a.business_id AS a, b.business_id AS b, count(*) AS n
  FROM visits a JOIN visits b USING (user_id) WHERE a.business_id <> b.business_id GROUP BY ALL),
similar_pairs AS (
  SELECT a, b, c.n / (x.n + y.n - c.n) AS overlap
  FROM common c JOIN sizes x ON x.business_id = a JOIN sizes y ON y.business_id = b),
scored AS (
  SELECT v.user_id, o.b AS business_id, round(sum(overlap), 9) AS score
  FROM visits v JOIN similar_pairs o ON o.a = v.business_id
  WHERE o.b IN (SELECT business_id FROM businesses WHERE is_open = 1) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id) AS rank,
       business_id, score
FROM scored ANTI JOIN visits USING (user_id, business_id) WHERE score > 0 QUALIFY rank <= 10
"""
