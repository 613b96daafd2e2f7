"""Plain SQL (DuckDB dialect) stating what deterministic queries return.

Each constant is an independent, plain-SQL statement of one query over the
raw tables registered as views named ``listings``, ``listing_calendar`` and
``amenity_changes``. The tests run both engines and compare the results.
"""

# Shared staging relations, written once and prefixed to every statement.
STAGING_CTES = r"""
WITH
raw_l AS (
  SELECT *, NULLIF(regexp_replace(trim(host_location, ' '), '[ \t\n\r\f]+', ' ', 'g'), '') AS loc
  FROM listings WHERE id IS NOT NULL
),
listings_clean AS (
  SELECT id AS listing_id,
    NULLIF(regexp_replace(trim(name, ' '), '[ \t\n\r\f]+', ' ', 'g'), '') AS listing_name,
    host_id,
    NULLIF(regexp_replace(trim(host_name, ' '), '[ \t\n\r\f]+', ' ', 'g'), '') AS host_name,
    CAST(host_since AS DATE) AS host_since,
    loc AS host_location,
    CASE WHEN len(string_split(loc, ', ')) = 3 THEN string_split(loc, ', ')[1] END AS host_city,
    CASE WHEN len(string_split(loc, ', ')) = 3 THEN string_split(loc, ', ')[2]
         WHEN upper(loc) = 'MASSACHUSETTS' THEN 'Massachusetts' END AS host_state,
    CASE WHEN len(string_split(loc, ', ')) = 3 THEN string_split(loc, ', ')[3]
         WHEN upper(loc) IN ('MASSACHUSETTS', 'US', 'UNITED STATES') THEN 'United States' END AS host_country,
    NULLIF(regexp_replace(trim(neighborhood, ' '), '[ \t\n\r\f]+', ' ', 'g'), '') AS host_neighborhood,
    NULLIF(regexp_replace(trim(property_type, ' '), '[ \t\n\r\f]+', ' ', 'g'), '') AS property_type,
    coalesce(contains(upper(room_type), 'ENTIRE'), false) AS is_entire_property,
    coalesce(contains(upper(room_type), 'PRIVATE'), false) AS is_private_room,
    accommodates AS accommodates_count,
    CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+[.]?[0-9]*', 0), '') AS DOUBLE) AS bathroom_count,
    bedrooms AS bedrooms_count,
    beds AS beds_count,
    CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price,
    number_of_reviews AS review_count,
    first_review AS first_review_date,
    last_review AS last_review_date,
    review_scores_rating,
    CASE WHEN json_valid(host_verifications) AND json_type(host_verifications) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(host_verifications, '$[*]'),
                                                    lambda x: json_type(x) = 'VARCHAR')), true)
         THEN from_json(host_verifications, '["VARCHAR"]') END AS host_verifications_list
  FROM raw_l
),
calendar_clean AS (
  SELECT listing_id, date AS calendar_date,
    CASE WHEN available = 't' THEN true WHEN available = 'f' THEN false END AS is_available,
    TRY_CAST(NULLIF(NULLIF(regexp_replace(trim(reservation_id, ' '), '[ \t\n\r\f]+', ' ', 'g'), ''), 'NULL') AS INTEGER) AS reservation_id,
    price AS nightly_price, minimum_nights, maximum_nights
  FROM listing_calendar WHERE listing_id IS NOT NULL AND date IS NOT NULL
),
calendar_daily AS (
  SELECT listing_id, calendar_date, bool_and(is_available) AS is_available,
    CAST(count(DISTINCT reservation_id) AS BIGINT) AS reservation_count,
    CASE WHEN count(reservation_id) > 0
         THEN list_sort(list_distinct(list(reservation_id) FILTER (WHERE reservation_id IS NOT NULL))) END AS reservation_ids,
    max(nightly_price) AS nightly_price, max(minimum_nights) AS minimum_nights,
    max(maximum_nights) AS maximum_nights
  FROM calendar_clean GROUP BY listing_id, calendar_date
),
changes_text AS (
  SELECT listing_id, change_at,
    lower(NULLIF(regexp_replace(trim(amenities, ' '), '[ \t\n\r\f]+', ' ', 'g'), '')) AS txt
  FROM amenity_changes WHERE listing_id IS NOT NULL AND change_at IS NOT NULL
),
amenity_changes_clean AS (
  SELECT listing_id, change_at, txt,
    CASE WHEN json_valid(txt) AND json_type(txt) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(txt, '$[*]'),
                                                    lambda x: json_type(x) = 'VARCHAR')), true)
         THEN from_json(txt, '["VARCHAR"]') END AS amenities_list
  FROM changes_text
),
amenity_history AS (
  SELECT md5(CAST(listing_id AS VARCHAR) || '|' || strftime(change_at, '%Y-%m-%d %H:%M:%S')) AS snapshot_key,
    listing_id, amenities_list, change_at AS valid_from,
    coalesce(lead(change_at) OVER (PARTITION BY listing_id ORDER BY change_at, txt NULLS LAST) - INTERVAL 1 DAY,
             TIMESTAMP '2022-07-11 00:00:00') AS valid_to
  FROM amenity_changes_clean
),
amenities_long AS (
  SELECT DISTINCT listing_id, unnest(amenities_list) AS amenity, valid_from, valid_to
  FROM amenity_history
),
amenities_standardized AS (
  SELECT listing_id, unnest(CASE
      WHEN contains(amenity, 'hdtv') AND (contains(amenity, 'netflix') OR contains(amenity, 'hbo')
           OR contains(amenity, 'amazon prime')) AND contains(amenity, 'cable') THEN ['smart tv', 'cable tv']
      WHEN contains(amenity, 'hdtv') AND (contains(amenity, 'netflix') OR contains(amenity, 'hbo')
           OR contains(amenity, 'amazon prime')) THEN ['smart tv']
      WHEN contains(amenity, 'standard cable') THEN ['cable tv']
      WHEN contains(amenity, 'body soap') OR contains(amenity, 'conditioner') OR contains(amenity, 'shampoo')
           OR contains(amenity, 'shower gel') THEN ['shower essentials']
      WHEN contains(amenity, 'baking sheet') THEN ['cooking basics']
      WHEN contains(amenity, 'coffee machine') THEN ['coffee maker']
      ELSE [amenity] END) AS amenity, valid_from, valid_to
  FROM amenities_long
),
versions AS (
  SELECT DISTINCT listing_id, valid_from, valid_to FROM amenity_history WHERE len(amenities_list) > 0
),
mart_core AS (
  SELECT d.listing_id, d.calendar_date, d.is_available, d.reservation_count, d.reservation_ids,
    d.nightly_price, d.minimum_nights, d.maximum_nights,
    l.listing_name, l.host_id, l.host_name, l.host_since, l.host_location, l.host_city, l.host_state,
    l.host_country, l.host_neighborhood, l.property_type, l.is_entire_property, l.is_private_room,
    l.accommodates_count, l.bathroom_count, l.bedrooms_count, l.beds_count, l.price AS listing_price,
    l.review_count, l.first_review_date, l.last_review_date, l.review_scores_rating,
    v.valid_from AS amenities_valid_from, v.valid_to AS amenities_valid_to
  FROM calendar_daily d
  LEFT JOIN listings_clean l ON d.listing_id = l.listing_id
  LEFT JOIN versions v ON d.listing_id = v.listing_id
    AND v.valid_from <= CAST(d.calendar_date AS TIMESTAMP) AND CAST(d.calendar_date AS TIMESTAMP) <= v.valid_to
),
version_flags AS (
  SELECT listing_id, valid_from, valid_to,
    bool_or(amenity = 'air conditioning') AS air_conditioning,
    bool_or(amenity = 'lockbox') AS lockbox,
    bool_or(amenity = 'first aid kit') AS first_aid_kit
  FROM amenities_standardized GROUP BY listing_id, valid_from, valid_to
),
mart_flags AS (
  SELECT m.*, f.air_conditioning, f.lockbox, f.first_aid_kit
  FROM mart_core m LEFT JOIN version_flags f ON m.listing_id = f.listing_id
    AND m.amenities_valid_from = f.valid_from AND m.amenities_valid_to = f.valid_to
),
revenue_days AS (
  SELECT *, reservation_count > 0 AS reserved,
    CASE WHEN reservation_count > 0 THEN coalesce(nightly_price, 0.0) ELSE 0.0 END AS revenue
  FROM calendar_daily
),
listing_nb AS (
  SELECT listing_id, nb AS host_neighborhood FROM (
    SELECT listing_id, unnest(CASE WHEN count(host_neighborhood) = 0 THEN [NULL]
                                   ELSE list_distinct(list(host_neighborhood)) END) AS nb
    FROM listings_clean GROUP BY listing_id)
)
"""

LISTINGS_CLEAN_SQL = STAGING_CTES + "SELECT * FROM listings_clean"
CALENDAR_CLEAN_SQL = STAGING_CTES + "SELECT * FROM calendar_clean"
CALENDAR_DAILY_SQL = STAGING_CTES + "SELECT * FROM calendar_daily"
AMENITY_CHANGES_CLEAN_SQL = STAGING_CTES + (
    "SELECT listing_id, change_at, amenities_list FROM amenity_changes_clean")
AMENITY_HISTORY_SQL = STAGING_CTES + "SELECT * FROM amenity_history"
AMENITIES_LONG_SQL = STAGING_CTES + "SELECT listing_id, amenity, valid_from, valid_to FROM amenities_long"
AMENITIES_STANDARDIZED_SQL = STAGING_CTES + "SELECT * FROM amenities_standardized"
VERIFICATIONS_LONG_SQL = STAGING_CTES + """
SELECT DISTINCT listing_id, host_id, unnest(host_verifications_list) AS host_verification
FROM listings_clean"""
LISTING_DAILY_MART_CORE_SQL = STAGING_CTES + "SELECT * FROM mart_core"
LISTING_DAY_AMENITIES_SQL = STAGING_CTES + r"""
SELECT DISTINCT d.listing_id, d.calendar_date, s.amenity,
  regexp_replace(replace(regexp_replace(lower(s.amenity), '[ /\\-]', '_', 'g'), '&', 'and'),
                 '[,.:;’''"()\[\]{}]', '', 'g') AS flag_column
FROM calendar_daily d JOIN amenities_standardized s ON d.listing_id = s.listing_id
  AND s.valid_from <= CAST(d.calendar_date AS TIMESTAMP) AND CAST(d.calendar_date AS TIMESTAMP) <= s.valid_to
WHERE s.amenity IS NOT NULL"""

MONTHLY_REVENUE_BY_AIR_CONDITIONING_SQL = STAGING_CTES + """
, g AS (
  SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS revenue_month, air_conditioning,
    sum(CASE WHEN reservation_count > 0 THEN nightly_price ELSE 0.0 END) AS total_revenue
  FROM mart_flags GROUP BY 1, 2
)
SELECT revenue_month, air_conditioning, total_revenue,
  sum(total_revenue) OVER (PARTITION BY revenue_month) AS monthly_total_revenue,
  round(100.0 * total_revenue / NULLIF(sum(total_revenue) OVER (PARTITION BY revenue_month), 0), 2)
    AS perc_monthly_total_rev
FROM g ORDER BY revenue_month, air_conditioning NULLS LAST"""

AVG_PRICE_CHANGE_BY_NEIGHBORHOOD_SQL = STAGING_CTES + """
SELECT s.host_neighborhood, avg(e.nightly_price - s.nightly_price) AS avg_price_change
FROM (SELECT * FROM mart_core WHERE calendar_date = DATE '2021-07-12') s
JOIN (SELECT * FROM mart_core WHERE calendar_date = DATE '2022-07-11') e
  ON s.listing_id = e.listing_id AND s.host_neighborhood = e.host_neighborhood
GROUP BY s.host_neighborhood ORDER BY s.host_neighborhood"""

LONGEST_POSSIBLE_STAY_SQL = STAGING_CTES + """
, q AS (
  SELECT listing_id, calendar_date, maximum_nights FROM mart_flags
  WHERE is_available AND lockbox AND first_aid_kit
), f AS (
  SELECT *, CASE WHEN lag(calendar_date) OVER w IS NULL
                   OR calendar_date - lag(calendar_date) OVER w <> 1 THEN 1 ELSE 0 END AS s
  FROM q WINDOW w AS (PARTITION BY listing_id ORDER BY calendar_date)
), r AS (
  SELECT *, sum(s) OVER (PARTITION BY listing_id ORDER BY calendar_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f
), runs AS (
  SELECT listing_id, min(calendar_date) AS available_from, max(calendar_date) AS available_to,
    count(*) AS available_days, arg_min_null(maximum_nights, calendar_date) AS maximum_nights
  FROM r GROUP BY listing_id, run
), scored AS (
  SELECT *, CASE WHEN maximum_nights IS NULL THEN available_days
                 ELSE least(available_days, maximum_nights) END AS longest_possible_stay_days
  FROM runs
)
SELECT listing_id, available_from, available_to, available_days, maximum_nights,
  longest_possible_stay_days
FROM scored QUALIFY row_number() OVER (PARTITION BY listing_id
  ORDER BY longest_possible_stay_days DESC, available_from) = 1
ORDER BY longest_possible_stay_days DESC, listing_id"""

CHECK_LISTING_HOST_NOT_NULL_SQL = STAGING_CTES + (
    "SELECT listing_id FROM listings_clean WHERE host_id IS NULL")
CHECK_LISTING_ID_UNIQUE_SQL = STAGING_CTES + """
SELECT listing_id, count(*) AS row_count FROM listings_clean GROUP BY listing_id HAVING count(*) > 1"""
CHECK_SNAPSHOT_KEY_UNIQUE_SQL = STAGING_CTES + """
SELECT snapshot_key, count(*) AS row_count FROM amenity_history
GROUP BY snapshot_key HAVING count(*) > 1"""
CHECK_CALENDAR_AVAILABILITY_VALUES_SQL = """
SELECT available, count(*) AS row_count FROM listing_calendar
WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
  AND available NOT IN ('t', 'f')
GROUP BY available"""
CHECK_MART_GRAIN_SQL = STAGING_CTES + """
SELECT listing_id, calendar_date, count(*) AS row_count FROM mart_core
GROUP BY listing_id, calendar_date HAVING count(*) > 1"""
CHECK_INTERVAL_ORDER_SQL = STAGING_CTES + (
    "SELECT listing_id, valid_from, valid_to FROM versions WHERE valid_to < valid_from")
CHECK_SINGLE_RESERVATION_SQL = STAGING_CTES + """
SELECT listing_id, calendar_date, reservation_count, reservation_ids FROM calendar_daily
WHERE reservation_count > 1"""
CHECK_LISTING_METRICS_SQL = STAGING_CTES + """
SELECT listing_id, accommodates_count, bedrooms_count, beds_count, bathroom_count, price,
  review_count, review_scores_rating
FROM listings_clean
WHERE accommodates_count < 1 OR bedrooms_count < 0 OR beds_count < 0 OR bathroom_count < 0
  OR price < 0 OR review_count < 0 OR review_scores_rating < 0"""
CHECK_NIGHT_LIMITS_SQL = STAGING_CTES + """
SELECT listing_id, calendar_date, minimum_nights, maximum_nights FROM calendar_daily
WHERE minimum_nights < 0 OR maximum_nights < 0 OR minimum_nights > maximum_nights"""
CHECK_REVIEW_DATES_SQL = STAGING_CTES + """
SELECT listing_id, first_review_date, last_review_date FROM listings_clean
WHERE last_review_date < first_review_date"""
CHECK_DAILY_GRAIN_SQL = STAGING_CTES + """
SELECT listing_id, calendar_date, count(*) AS row_count FROM calendar_daily
GROUP BY listing_id, calendar_date HAVING count(*) > 1"""

NULL_KEY_COUNTS_SQL = """
SELECT 'listings' AS table_name, 'id' AS column_name,
  count(*) FILTER (WHERE id IS NULL) AS null_rows, count(*) AS total_rows FROM listings
UNION ALL SELECT 'listing_calendar', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL), count(*)
  FROM listing_calendar
UNION ALL SELECT 'listing_calendar', 'date', count(*) FILTER (WHERE date IS NULL), count(*)
  FROM listing_calendar
UNION ALL SELECT 'amenity_changes', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL), count(*)
  FROM amenity_changes
UNION ALL SELECT 'amenity_changes', 'change_at', count(*) FILTER (WHERE change_at IS NULL), count(*)
  FROM amenity_changes"""

CALENDAR_CONFLICTING_DAYS_SQL = STAGING_CTES + """
SELECT * FROM (
  SELECT listing_id, calendar_date, count(*) AS row_count,
    coalesce(bool_or(is_available) AND bool_or(NOT is_available), false) AS mixed_availability,
    count(DISTINCT nightly_price) AS distinct_prices,
    count(DISTINCT minimum_nights) AS distinct_minimum_nights,
    count(DISTINCT maximum_nights) AS distinct_maximum_nights
  FROM calendar_clean GROUP BY listing_id, calendar_date)
WHERE mixed_availability OR distinct_prices > 1 OR distinct_minimum_nights > 1
  OR distinct_maximum_nights > 1"""

CALENDAR_ORPHAN_LISTINGS_SQL = STAGING_CTES + """
SELECT listing_id, count(*) AS calendar_rows, min(calendar_date) AS first_date,
  max(calendar_date) AS last_date
FROM calendar_clean WHERE listing_id NOT IN (SELECT listing_id FROM listings_clean)
GROUP BY listing_id"""

CALENDAR_COVERAGE_GAPS_SQL = STAGING_CTES + """
SELECT listing_id, min(calendar_date) AS first_date, max(calendar_date) AS last_date,
  count(*) AS present_days,
  CAST(max(calendar_date) - min(calendar_date) + 1 - count(*) AS BIGINT) AS missing_days
FROM calendar_daily GROUP BY listing_id"""

PRICE_CHANGE_BY_LISTING_SQL = STAGING_CTES + """
SELECT s.listing_id, s.nightly_price AS start_price, e.nightly_price AS end_price,
  e.nightly_price - s.nightly_price AS price_change,
  100.0 * (e.nightly_price - s.nightly_price) / NULLIF(s.nightly_price, 0) AS price_change_pct
FROM (SELECT * FROM calendar_daily WHERE calendar_date = DATE '2021-07-12') s
JOIN (SELECT * FROM calendar_daily WHERE calendar_date = DATE '2022-07-11') e
  ON s.listing_id = e.listing_id"""

RESERVATION_STAYS_SQL = STAGING_CTES + """
SELECT listing_id, reservation_id, min(calendar_date) AS first_night, max(calendar_date) AS last_night,
  count(*) AS nights, sum(nightly_price) AS revenue,
  count(*) = max(calendar_date) - min(calendar_date) + 1 AS contiguous
FROM (SELECT listing_id, calendar_date, nightly_price, unnest(reservation_ids) AS reservation_id
      FROM calendar_daily)
GROUP BY listing_id, reservation_id"""

DAILY_MARKET_SUMMARY_SQL = STAGING_CTES + """
SELECT calendar_date, count(*) AS listed, count(*) FILTER (WHERE is_available) AS available,
  count(*) FILTER (WHERE reserved) AS reserved, avg(nightly_price) AS avg_price,
  sum(revenue) AS revenue
FROM revenue_days GROUP BY calendar_date"""

NEIGHBORHOOD_MONTH_KPIS_SQL = STAGING_CTES + """
SELECT CAST(date_trunc('month', d.calendar_date) AS DATE) AS month, n.host_neighborhood,
  count(*) AS listing_days, count(*) FILTER (WHERE reserved) AS reserved_days,
  sum(revenue) AS revenue,
  count(*) FILTER (WHERE reserved) / count(*) AS occupancy,
  sum(revenue) / NULLIF(count(*) FILTER (WHERE reserved), 0) AS adr,
  sum(revenue) / count(*) AS revpar
FROM revenue_days d LEFT JOIN listing_nb n ON d.listing_id = n.listing_id
GROUP BY 1, 2"""

HOST_LOCATION_BREAKDOWN_SQL = STAGING_CTES + """
SELECT host_country, host_state, count(*) AS listing_rows,
  count(*) FILTER (WHERE host_location IS NOT NULL AND host_country IS NULL AND host_state IS NULL)
    AS unparsed_rows
FROM listings_clean GROUP BY host_country, host_state"""

FUTURE_DATED_CHANGES_SQL = """
SELECT listing_id, change_at, extracted_at FROM amenity_changes
WHERE listing_id IS NOT NULL AND change_at >= TIMESTAMP '2022-07-12 00:00:00'"""

RESERVATION_LEAD_TIME_SQL = """
WITH r AS (
  SELECT listing_id, date, extracted_at,
    TRY_CAST(NULLIF(NULLIF(regexp_replace(trim(reservation_id, ' '), '[ \t\n\r\f]+', ' ', 'g'), ''), 'NULL') AS INTEGER)
      AS reservation_id
  FROM listing_calendar WHERE listing_id IS NOT NULL AND date IS NOT NULL
)
SELECT listing_id, reservation_id, min(extracted_at) AS first_seen, min(date) AS first_night,
  CAST(min(date) - CAST(min(extracted_at) AS DATE) AS INTEGER) AS lead_days
FROM r WHERE reservation_id IS NOT NULL GROUP BY listing_id, reservation_id"""

AVAILABILITY_RUNS_SQL = STAGING_CTES + """
, q AS (SELECT listing_id, calendar_date, maximum_nights FROM calendar_daily WHERE is_available),
f AS (
  SELECT *, CASE WHEN lag(calendar_date) OVER w IS NULL
                   OR calendar_date - lag(calendar_date) OVER w <> 1 THEN 1 ELSE 0 END AS s
  FROM q WINDOW w AS (PARTITION BY listing_id ORDER BY calendar_date)
), r AS (
  SELECT *, sum(s) OVER (PARTITION BY listing_id ORDER BY calendar_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f
)
SELECT listing_id, min(calendar_date) AS run_start, max(calendar_date) AS run_end,
  count(*) AS run_days, arg_min_null(maximum_nights, calendar_date) AS maximum_nights,
  CASE WHEN arg_min_null(maximum_nights, calendar_date) IS NULL THEN count(*)
       ELSE least(count(*), arg_min_null(maximum_nights, calendar_date)) END AS bookable_days
FROM r GROUP BY listing_id, run"""

CHANGELOG_TIMESTAMP_TIES_SQL = STAGING_CTES + """
SELECT listing_id, change_at, count(*) AS row_count,
  count(DISTINCT coalesce(CAST(amenities_list AS VARCHAR), '<null>')) AS distinct_sets
FROM amenity_changes_clean GROUP BY listing_id, change_at HAVING count(*) > 1"""

AMENITY_CHANGE_DIFF_SQL = STAGING_CTES + """
, s AS (
  SELECT listing_id, valid_from, valid_to,
    list_distinct(coalesce(amenities_list, []::VARCHAR[])) AS st FROM amenity_history
), p AS (
  SELECT *, lag(st) OVER w AS prev, row_number() OVER w AS rn FROM s
  WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from, valid_to, array_to_string(st, chr(1)))
)
SELECT listing_id, valid_from,
  list_sort(list_filter(st, lambda x: NOT list_contains(prev, x))) AS added,
  list_sort(list_filter(prev, lambda x: NOT list_contains(st, x))) AS removed
FROM p WHERE rn > 1"""

CHECK_INTERVAL_OVERLAP_SQL = STAGING_CTES + """
SELECT * FROM (
  SELECT listing_id, valid_from, valid_to,
    lag(valid_to) OVER (PARTITION BY listing_id ORDER BY valid_from, valid_to) AS previous_valid_to
  FROM versions)
WHERE valid_from <= previous_valid_to"""

LISTING_REVENUE_RANKING_BY_MONTH_SQL = STAGING_CTES + """
, m AS (
  SELECT listing_id, CAST(date_trunc('month', calendar_date) AS DATE) AS month, sum(revenue) AS revenue
  FROM revenue_days GROUP BY 1, 2
), j AS (
  SELECT m.month, n.host_neighborhood, m.listing_id, m.revenue
  FROM m LEFT JOIN listing_nb n ON m.listing_id = n.listing_id
)
SELECT a.month, a.host_neighborhood, a.listing_id, a.revenue,
  CAST(1 + count(b.listing_id) AS INTEGER) AS rank
FROM j a LEFT JOIN j b ON a.month = b.month
  AND a.host_neighborhood IS NOT DISTINCT FROM b.host_neighborhood AND b.revenue > a.revenue
GROUP BY a.month, a.host_neighborhood, a.listing_id, a.revenue"""


FLAG_NAME_SQL = r"""regexp_replace(replace(regexp_replace(lower({x}), '[ /\\-]', '_', 'g'), '&', 'and'), '[,.:;’''"()\[\]{{}}]', '', 'g')"""

MONTHLY_REVENUE_BY_AMENITY_SQL = STAGING_CTES + """
, lda AS (
  SELECT DISTINCT d.listing_id, d.calendar_date, s.amenity
  FROM calendar_daily d JOIN amenities_standardized s ON d.listing_id = s.listing_id
    AND s.valid_from <= CAST(d.calendar_date AS TIMESTAMP) AND CAST(d.calendar_date AS TIMESTAMP) <= s.valid_to
  WHERE s.amenity IS NOT NULL
), tot AS (
  SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS revenue_month, sum(revenue) AS month_revenue
  FROM revenue_days GROUP BY 1
), g AS (
  SELECT CAST(date_trunc('month', d.calendar_date) AS DATE) AS revenue_month, a.amenity,
    sum(d.revenue) AS revenue_with, count(*) FILTER (WHERE d.reserved) AS reserved_days_with
  FROM revenue_days d JOIN lda a ON d.listing_id = a.listing_id AND d.calendar_date = a.calendar_date
  GROUP BY 1, 2
)
SELECT g.revenue_month, g.amenity, g.revenue_with, g.reserved_days_with, t.month_revenue,
  round(100.0 * g.revenue_with / NULLIF(t.month_revenue, 0), 2) AS perc_of_month
FROM g LEFT JOIN tot t ON g.revenue_month = t.revenue_month"""

AMENITY_ADOPTION_MONTHLY_SQL = STAGING_CTES + """
, months AS (SELECT CAST(unnest(generate_series(DATE '2021-07-01', DATE '2022-07-01', INTERVAL 1 MONTH)) AS DATE) AS month),
cov AS (
  SELECT m.month, s.listing_id, s.amenity FROM months m JOIN amenities_standardized s
    ON s.valid_from <= CAST(m.month AS TIMESTAMP) AND CAST(m.month AS TIMESTAMP) <= s.valid_to
), lc AS (SELECT month, count(DISTINCT listing_id) AS listings_covered FROM cov GROUP BY month),
la AS (SELECT month, amenity, count(DISTINCT listing_id) AS listings_with FROM cov
       WHERE amenity IS NOT NULL GROUP BY month, amenity)
SELECT la.month, la.amenity, la.listings_with, lc.listings_covered,
  la.listings_with / lc.listings_covered AS share
FROM la JOIN lc ON la.month = lc.month"""

LISTING_AMENITIES_AS_OF_SQL = STAGING_CTES + """
, v AS (
  SELECT DISTINCT listing_id, valid_from, valid_to FROM amenity_history
  WHERE valid_from <= TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-01-01 00:00:00' <= valid_to
), a AS (
  SELECT listing_id, valid_from, valid_to, list_sort(list_distinct(list(amenity))) AS amenities
  FROM amenities_standardized WHERE amenity IS NOT NULL GROUP BY 1, 2, 3
)
SELECT v.listing_id, v.valid_from, v.valid_to, coalesce(a.amenities, []::VARCHAR[]) AS amenities
FROM v LEFT JOIN a ON v.listing_id = a.listing_id AND v.valid_from = a.valid_from
  AND v.valid_to = a.valid_to"""

AMENITY_VALUE_DOMAIN_SQL = STAGING_CTES + """
, g AS (
  SELECT amenity, count(*) AS versions FROM (
    SELECT DISTINCT amenity, listing_id, valid_from, valid_to FROM amenities_standardized
    WHERE amenity IS NOT NULL) GROUP BY amenity
)
SELECT amenity, """ + FLAG_NAME_SQL.format(x="amenity") + """ AS flag_column, versions,
  CAST(row_number() OVER (ORDER BY amenity) AS INTEGER) AS position
FROM g"""

VERIFICATION_COVERAGE_BY_NEIGHBORHOOD_SQL = STAGING_CTES + """
, vl AS (SELECT DISTINCT listing_id, unnest(host_verifications_list) AS host_verification FROM listings_clean),
tot AS (SELECT host_neighborhood, count(DISTINCT listing_id) AS listings FROM listing_nb GROUP BY 1),
w AS (
  SELECT n.host_neighborhood, v.host_verification, count(DISTINCT n.listing_id) AS listings_with
  FROM listing_nb n JOIN vl v ON n.listing_id = v.listing_id GROUP BY 1, 2
)
SELECT w.host_neighborhood, w.host_verification, w.listings_with, t.listings,
  w.listings_with / t.listings AS share
FROM w JOIN tot t ON w.host_neighborhood IS NOT DISTINCT FROM t.host_neighborhood"""

HOST_PORTFOLIO_SUMMARY_SQL = STAGING_CTES + """
, held AS (SELECT DISTINCT host_id, listing_id FROM listings_clean WHERE host_id IS NOT NULL),
per AS (
  SELECT listing_id, count(*) AS listing_days, count(*) FILTER (WHERE reserved) AS reserved_days,
    sum(revenue) AS revenue FROM revenue_days GROUP BY 1
), since AS (SELECT host_id, min(host_since) AS host_since FROM listings_clean
             WHERE host_id IS NOT NULL GROUP BY 1)
SELECT h.host_id, count(*) AS listings,
  CAST(coalesce(sum(p.listing_days), 0) AS BIGINT) AS listing_days,
  CAST(coalesce(sum(p.reserved_days), 0) AS BIGINT) AS reserved_days,
  coalesce(sum(p.revenue), 0.0) AS revenue, any_value(s.host_since) AS host_since
FROM held h LEFT JOIN per p ON h.listing_id = p.listing_id LEFT JOIN since s ON h.host_id = s.host_id
GROUP BY h.host_id"""

WEEKEND_PRICE_PREMIUM_SQL = STAGING_CTES + """
, r AS (
  SELECT n.host_neighborhood, d.nightly_price, dayofweek(d.calendar_date) IN (5, 6) AS weekend
  FROM calendar_daily d LEFT JOIN listing_nb n ON d.listing_id = n.listing_id
  WHERE d.nightly_price IS NOT NULL
), g AS (
  SELECT host_neighborhood, avg(nightly_price) FILTER (WHERE weekend) AS weekend_avg,
    avg(nightly_price) FILTER (WHERE NOT weekend) AS weekday_avg FROM r GROUP BY 1
)
SELECT *, 100.0 * (weekend_avg - weekday_avg) / NULLIF(weekday_avg, 0) AS premium_pct FROM g"""

TOP_REVENUE_LISTINGS_PER_NEIGHBORHOOD_SQL = STAGING_CTES + """
, nb AS (SELECT DISTINCT listing_id, host_neighborhood FROM listings_clean WHERE host_neighborhood IS NOT NULL),
rev AS (SELECT listing_id, sum(revenue) AS revenue FROM revenue_days GROUP BY 1),
r AS (
  SELECT nb.host_neighborhood, nb.listing_id, coalesce(rev.revenue, 0.0) AS revenue
  FROM nb LEFT JOIN rev ON nb.listing_id = rev.listing_id
)
SELECT host_neighborhood, CAST(rank AS INTEGER) AS rank, listing_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY host_neighborhood ORDER BY revenue DESC, listing_id) AS rank
  FROM r) WHERE rank <= 10"""

NEIGHBORHOOD_PRICE_PERCENTILES_SQL = STAGING_CTES + """
SELECT CAST(date_trunc('month', d.calendar_date) AS DATE) AS month, n.host_neighborhood,
  count(*) AS n,
  quantile_cont(d.nightly_price, 0.25) AS p25, quantile_cont(d.nightly_price, 0.5) AS p50,
  quantile_cont(d.nightly_price, 0.75) AS p75
FROM calendar_daily d LEFT JOIN listing_nb n ON d.listing_id = n.listing_id
WHERE d.nightly_price IS NOT NULL GROUP BY 1, 2"""

MIN_STAY_VIOLATIONS_SQL = STAGING_CTES + """
, st AS (
  SELECT listing_id, reservation_id, min(calendar_date) AS first_night, count(*) AS nights
  FROM (SELECT listing_id, calendar_date, unnest(reservation_ids) AS reservation_id FROM calendar_daily)
  GROUP BY 1, 2
)
SELECT st.listing_id, st.reservation_id, st.first_night, st.nights, d.minimum_nights
FROM st JOIN calendar_daily d ON st.listing_id = d.listing_id AND st.first_night = d.calendar_date
WHERE st.nights < d.minimum_nights"""

STAY_LIMIT_CHANGES_SQL = STAGING_CTES + """
SELECT listing_id, calendar_date, prev_minimum_nights, prev_maximum_nights, minimum_nights, maximum_nights
FROM (
  SELECT listing_id, calendar_date, minimum_nights, maximum_nights,
    lag(minimum_nights) OVER w AS prev_minimum_nights, lag(maximum_nights) OVER w AS prev_maximum_nights,
    row_number() OVER w AS rn
  FROM calendar_daily WINDOW w AS (PARTITION BY listing_id ORDER BY calendar_date))
WHERE rn > 1 AND (prev_minimum_nights IS DISTINCT FROM minimum_nights
                  OR prev_maximum_nights IS DISTINCT FROM maximum_nights)"""

RESERVATION_LISTING_CONFLICTS_SQL = STAGING_CTES + """
, p AS (SELECT DISTINCT reservation_id, listing_id, calendar_date FROM calendar_clean
        WHERE reservation_id IS NOT NULL)
SELECT reservation_id, list_sort(list_distinct(list(listing_id))) AS listing_ids, count(*) AS days
FROM p GROUP BY reservation_id HAVING count(DISTINCT listing_id) > 1"""

LATE_ARRIVING_ROWS_SQL = """
WITH e AS (
  SELECT 'listing_calendar' AS table_name, CAST(date AS TIMESTAMP) AS event_time, extracted_at,
    extracted_at >= CAST(date AS TIMESTAMP) + INTERVAL 1 DAY AS late
  FROM listing_calendar WHERE date IS NOT NULL
  UNION ALL
  SELECT 'amenity_changes', change_at, extracted_at, extracted_at > change_at + INTERVAL 7 DAY
  FROM amenity_changes WHERE change_at IS NOT NULL
)
SELECT table_name, CAST(date_trunc('month', event_time) AS DATE) AS event_month, count(*) AS total_rows,
  count(*) FILTER (WHERE late) AS late_rows,
  CAST(max(CASE WHEN late THEN floor(epoch_us(extracted_at - event_time) / 86400000000.0) END) AS INTEGER)
    AS max_delay_days
FROM e GROUP BY 1, 2"""

LISTING_VALUE_PARSE_FAILURES_SQL = """
SELECT id AS listing_id, 'bathrooms_text' AS column_name, bathrooms_text AS raw_value
FROM listings WHERE id IS NOT NULL AND bathrooms_text IS NOT NULL
  AND NOT regexp_matches(bathrooms_text, '[0-9]')
UNION ALL
SELECT id, 'price', price FROM listings WHERE id IS NOT NULL AND price IS NOT NULL
  AND NOT regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+([.][0-9]+)?')"""

INVALID_LIST_TEXT_QUARANTINE_SQL = STAGING_CTES + """
, t AS (
  SELECT listing_id, change_at, amenities,
    lower(NULLIF(regexp_replace(trim(amenities, ' '), '[ \t\n\r\f]+', ' ', 'g'), '')) AS txt
  FROM amenity_changes
  WHERE listing_id IS NOT NULL AND change_at IS NOT NULL AND amenities IS NOT NULL
)
SELECT 'amenity_changes' AS table_name, listing_id, change_at, amenities AS raw_text FROM t
WHERE NOT CASE WHEN json_valid(txt) AND json_type(txt) = 'ARRAY'
               THEN coalesce(list_bool_and(list_transform(json_extract(txt, '$[*]'),
                                                          lambda x: json_type(x) = 'VARCHAR')), true)
               ELSE false END
UNION ALL
SELECT 'listings', id, CAST(NULL AS TIMESTAMP), host_verifications FROM listings
WHERE id IS NOT NULL AND host_verifications IS NOT NULL
  AND NOT CASE WHEN json_valid(host_verifications) AND json_type(host_verifications) = 'ARRAY'
               THEN coalesce(list_bool_and(list_transform(json_extract(host_verifications, '$[*]'),
                                                          lambda x: json_type(x) = 'VARCHAR')), true)
               ELSE false END"""

AMENITY_GAP_DAYS_SQL = STAGING_CTES + """
, span AS (SELECT listing_id, min(valid_from) AS first_from FROM amenity_history GROUP BY 1),
cand AS (
  SELECT d.listing_id, d.calendar_date FROM calendar_daily d JOIN span s ON d.listing_id = s.listing_id
  WHERE d.calendar_date >= CAST(s.first_from AS DATE) AND d.calendar_date <= DATE '2022-07-11'
), gaps AS (
  SELECT * FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM amenity_history h WHERE h.listing_id = c.listing_id
      AND h.valid_from <= CAST(c.calendar_date AS TIMESTAMP) AND CAST(c.calendar_date AS TIMESTAMP) <= h.valid_to)
)
SELECT g.listing_id, g.calendar_date,
  (SELECT min(h.valid_from) FROM amenity_history h WHERE h.listing_id = g.listing_id
     AND h.valid_from > CAST(g.calendar_date AS TIMESTAMP)) AS next_change_at
FROM gaps g"""

PIVOT_NAME_COLLISIONS_SQL = STAGING_CTES + """
, claims AS (
  SELECT DISTINCT """ + FLAG_NAME_SQL.format(x="amenity") + """ AS flag_column, 'amenity:' || amenity AS claimant
  FROM amenities_standardized WHERE amenity IS NOT NULL
  UNION
  SELECT DISTINCT """ + FLAG_NAME_SQL.format(x="v") + """, 'verification:' || v
  FROM (SELECT unnest(host_verifications_list) AS v FROM listings_clean) WHERE v IS NOT NULL
  UNION
  SELECT c, 'column:' || c FROM (SELECT unnest(['listing_id', 'calendar_date', 'is_available',
    'reservation_count', 'reservation_ids', 'nightly_price', 'minimum_nights', 'maximum_nights',
    'listing_name', 'host_id', 'host_name', 'host_since', 'host_location', 'host_city', 'host_state',
    'host_country', 'host_neighborhood', 'property_type', 'is_entire_property', 'is_private_room',
    'accommodates_count', 'bathroom_count', 'bedrooms_count', 'beds_count', 'listing_price',
    'review_count', 'first_review_date', 'last_review_date', 'review_scores_rating',
    'amenities_valid_from', 'amenities_valid_to']) AS c)
)
SELECT flag_column, list_sort(list(claimant)) AS claimants FROM claims
GROUP BY flag_column HAVING count(*) > 1"""

DAY_STATUS_BY_NEIGHBORHOOD_MONTH_SQL = STAGING_CTES + """
SELECT CAST(date_trunc('month', d.calendar_date) AS DATE) AS month, n.host_neighborhood,
  count(*) AS listing_days, count(*) FILTER (WHERE reserved) AS reserved_days,
  count(*) FILTER (WHERE NOT reserved AND is_available) AS open_days,
  count(*) FILTER (WHERE NOT reserved AND NOT is_available) AS blocked_days,
  count(*) FILTER (WHERE NOT reserved AND is_available IS NULL) AS unknown_days,
  count(*) FILTER (WHERE NOT reserved AND NOT is_available) / count(*) AS blocked_share
FROM revenue_days d LEFT JOIN listing_nb n ON d.listing_id = n.listing_id
GROUP BY 1, 2"""

NIGHTLY_PRICE_OUTLIERS_SQL = STAGING_CTES + """
, p AS (SELECT listing_id, calendar_date, nightly_price FROM calendar_daily WHERE nightly_price IS NOT NULL),
m AS (SELECT listing_id, quantile_cont(nightly_price, 0.5) AS median_price FROM p GROUP BY 1),
d AS (SELECT p.*, m.median_price, abs(p.nightly_price - m.median_price) AS dev FROM p JOIN m USING (listing_id)),
a AS (SELECT listing_id, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY 1),
s AS (
  SELECT d.listing_id, d.calendar_date, d.nightly_price, d.median_price, a.mad,
    d.dev / NULLIF(greatest(a.mad, 0.05 * abs(d.median_price)), 0) AS robust_score
  FROM d JOIN a USING (listing_id)
)
SELECT * FROM s WHERE robust_score > 5.0"""

LISTING_LINK_COMPONENTS_SQL = STAGING_CTES + """
, members AS (
  SELECT DISTINCT listing_id, 'h' || CAST(host_id AS VARCHAR) AS grp FROM listings_clean
  WHERE host_id IS NOT NULL
  UNION
  SELECT DISTINCT listing_id, 'r' || CAST(reservation_id AS VARCHAR) FROM calendar_clean
  WHERE reservation_id IS NOT NULL
), nodes AS (
  SELECT listing_id FROM listings_clean UNION SELECT listing_id FROM calendar_clean
), reach AS (
  WITH RECURSIVE r(listing_id, label) AS (
    SELECT listing_id, listing_id FROM nodes
    UNION
    SELECT b.listing_id, r.label FROM r JOIN members a ON r.listing_id = a.listing_id
      JOIN members b ON a.grp = b.grp
  )
  SELECT listing_id, min(label) AS component_id FROM r GROUP BY listing_id
)
SELECT listing_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM reach"""

LISTING_UNIT_OCCUPANCY_SQL = """
SELECT listing_id, unit_id, count(*) AS listed_nights,
  CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS reserved_nights,
  count(*) FILTER (WHERE booked) / count(*) AS occupancy
FROM (SELECT listing_id, unit_id, date, bool_or(TRY_CAST(trim(reservation_id) AS INTEGER) IS NOT NULL) AS booked
      FROM unit_calendar WHERE listing_id IS NOT NULL AND unit_id IS NOT NULL AND date IS NOT NULL
      GROUP BY ALL)
GROUP BY listing_id, unit_id"""

RESERVATION_REVENUE_RECONCILIATION_SQL = STAGING_CTES + """
SELECT listing_id, sum(coalesce(nightly_price, 0)) AS day_revenue,
  sum(coalesce(nightly_price, 0) * reservation_count) AS stay_revenue,
  sum(coalesce(nightly_price, 0) * (reservation_count - 1)) AS double_counted,
  count(*) FILTER (WHERE reservation_count > 1) AS multi_reservation_days
FROM calendar_daily WHERE reservation_count > 0 GROUP BY listing_id"""

_STATE_OF_DAYS = """
  SELECT listing_id, date AS day,
    coalesce(list_sort(list(DISTINCT TRY_CAST(trim(reservation_id) AS INTEGER))
      FILTER (WHERE TRY_CAST(trim(reservation_id) AS INTEGER) IS NOT NULL)), []) AS ids, max(price) AS price
  FROM listing_calendar WHERE listing_id IS NOT NULL AND date IS NOT NULL"""
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH final AS ({_STATE_OF_DAYS} GROUP BY ALL),
closing AS ({_STATE_OF_DAYS} AND extracted_at < date_trunc('month', date) + INTERVAL 1 MONTH GROUP BY ALL)
SELECT CAST(date_trunc('month', f.day) AS DATE) AS month,
  count(*) FILTER (WHERE len(c.ids) > 0) AS closing_reserved_days,
  count(*) FILTER (WHERE len(f.ids) > 0) AS final_reserved_days,
  coalesce(sum(c.price) FILTER (WHERE len(c.ids) > 0), 0) AS closing_revenue,
  coalesce(sum(f.price) FILTER (WHERE len(f.ids) > 0), 0) AS final_revenue,
  count(*) FILTER (WHERE c.day IS NULL OR c.ids <> f.ids OR c.price IS DISTINCT FROM f.price) AS restated_days
FROM final f LEFT JOIN closing c ON f.listing_id = c.listing_id AND f.day = c.day GROUP BY 1"""

BOOKING_PACE_BY_STAY_MONTH_SQL = """
WITH extracts AS (
  SELECT listing_id, date, TRY_CAST(trim(reservation_id) AS INTEGER) AS reservation_id, extracted_at
  FROM listing_calendar WHERE listing_id IS NOT NULL AND date IS NOT NULL
    AND TRY_CAST(trim(reservation_id) AS INTEGER) IS NOT NULL),
nights AS (SELECT date_trunc('month', date) AS stay_month, min(extracted_at) AS known
           FROM extracts GROUP BY listing_id, date, reservation_id),
months AS (SELECT unnest(generate_series(date_trunc('month', min(extracted_at)),
             date_trunc('month', max(extracted_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of FROM extracts)
SELECT CAST(stay_month AS DATE) AS stay_month, CAST(as_of AS DATE) AS as_of,
  count(*) FILTER (WHERE known < as_of) AS nights_on_books,
  count(*) FILTER (WHERE known < as_of) / count(*) AS share_of_final
FROM nights, months GROUP BY ALL HAVING count(*) FILTER (WHERE known < as_of) > 0"""

BOOKABLE_WEEK_SUPPLY_SQL = STAGING_CTES + """
, weeks AS (
  SELECT a.listing_id, a.calendar_date AS check_in,
    CASE WHEN count(b.nightly_price) = 7 THEN sum(b.nightly_price) END AS price
  FROM calendar_daily a JOIN calendar_daily b ON a.listing_id = b.listing_id
    AND b.calendar_date BETWEEN a.calendar_date AND a.calendar_date + 6
  WHERE coalesce(a.minimum_nights, 7) <= 7 AND coalesce(a.maximum_nights, 7) >= 7
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE b.is_available) = 7)
SELECT check_in, host_neighborhood, count(*) AS bookable_listings, min(price) AS lowest_price,
  median(price) AS median_price
FROM weeks LEFT JOIN listing_nb USING (listing_id) GROUP BY 1, 2"""

AMENITY_ADDITION_LIFT_SQL = STAGING_CTES + """
, states AS (SELECT listing_id, valid_from AS change_at, list(DISTINCT amenity) AS has
             FROM amenities_standardized GROUP BY 1, 2),
steps AS (SELECT listing_id, change_at, has, lag(has) OVER (PARTITION BY listing_id ORDER BY change_at) AS had FROM states),
additions AS (SELECT listing_id, change_at, CAST(change_at AS DATE) AS day,
                unnest(list_filter(has, lambda x: NOT list_contains(had, x))) AS amenity
              FROM steps WHERE had IS NOT NULL),
excess AS (SELECT listing_id, calendar_date, CAST(reservation_count > 0 AS INTEGER)
             - avg(CAST(reservation_count > 0 AS INTEGER)) OVER (PARTITION BY calendar_date) AS x
           FROM calendar_daily),
sides AS (SELECT a.listing_id, change_at, amenity, sum(x) FILTER (WHERE calendar_date < day) AS b,
            count(*) FILTER (WHERE calendar_date < day) AS nb, sum(x) FILTER (WHERE calendar_date > day) AS a,
            count(*) FILTER (WHERE calendar_date > day) AS na
          FROM additions a JOIN excess e ON a.listing_id = e.listing_id
            AND calendar_date BETWEEN day - 28 AND day + 28 GROUP BY 1, 2, 3)
SELECT amenity, count(*) AS additions, sum(b) / sum(nb) AS excess_before, sum(a) / sum(na) AS excess_after,
  sum(a) / sum(na) - sum(b) / sum(nb) AS lift
FROM sides WHERE nb > 0 AND na > 0 GROUP BY amenity"""

RESERVATION_CANCELLATIONS_SQL = r"""
WITH rows AS (
  SELECT listing_id, unit_id, date, reservation_id, price, extracted_at FROM unit_calendar
  WHERE listing_id IS NOT NULL AND unit_id IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT listing_id, NULL, date, reservation_id, price, extracted_at FROM listing_calendar
  WHERE listing_id IS NOT NULL AND date IS NOT NULL
    AND listing_id NOT IN (SELECT listing_id FROM unit_calendar WHERE listing_id IS NOT NULL)
),
r AS (
  SELECT DISTINCT listing_id, coalesce(unit_id, -1) AS unit, date, price, extracted_at,
    TRY_CAST(NULLIF(NULLIF(regexp_replace(trim(reservation_id, ' '), '[ \t\n\r\f]+', ' ', 'g'), ''), 'NULL') AS INTEGER) AS res
  FROM rows
),
latest AS (SELECT listing_id, unit, date, max(extracted_at) AS t FROM r GROUP BY ALL),
held AS (
  SELECT DISTINCT r.listing_id, r.unit, r.date, r.res FROM r JOIN latest l
    ON r.listing_id = l.listing_id AND r.unit = l.unit AND r.date = l.date AND r.extracted_at = l.t
  WHERE r.res IS NOT NULL
),
nights AS (
  SELECT listing_id, unit, date, res, max(price) AS price, max(extracted_at) AS t FROM r WHERE res IS NOT NULL GROUP BY ALL
),
judged AS (
  SELECT n.*,
    NOT EXISTS (SELECT 1 FROM held h WHERE h.listing_id = n.listing_id AND h.date = n.date AND h.res = n.res) AS gone,
    EXISTS (SELECT 1 FROM held h WHERE h.listing_id = n.listing_id AND h.unit = n.unit AND h.date = n.date) AS again
  FROM nights n
),
noticed AS (
  SELECT n.listing_id, n.res, min(r.extracted_at) AS noticed_at FROM judged n JOIN r
    ON r.listing_id = n.listing_id AND r.unit = n.unit AND r.date = n.date AND r.extracted_at > n.t
  WHERE n.gone GROUP BY ALL
),
totals AS (
  SELECT listing_id, res, count(*) AS booked_nights, CAST(count(*) FILTER (WHERE gone) AS BIGINT) AS cancelled_nights,
    CAST(count(*) FILTER (WHERE gone AND again) AS BIGINT) AS rebooked_nights,
    coalesce(sum(price) FILTER (WHERE gone AND NOT again), 0.0) AS lost_revenue
  FROM judged GROUP BY ALL
)
SELECT t.listing_id, t.res AS reservation_id, booked_nights, cancelled_nights, rebooked_nights, lost_revenue, noticed_at
FROM totals t LEFT JOIN noticed n ON t.listing_id = n.listing_id AND t.res = n.res WHERE cancelled_nights > 0"""

REVENUE_CHANGE_DRIVERS_SQL = STAGING_CTES + """
, m AS (
  SELECT listing_id, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
    count(*) FILTER (WHERE reservation_count > 0 AND nightly_price IS NOT NULL) AS n,
    coalesce(sum(nightly_price) FILTER (WHERE reservation_count > 0), 0) AS r
  FROM calendar_daily GROUP BY 1, 2
),
p AS (SELECT listing_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, n, r FROM m),
b AS (
  SELECT coalesce(m.listing_id, p.listing_id) AS listing_id, coalesce(m.month, p.month) AS month,
    m.n AS n, m.r AS r, p.n AS n0, p.r AS r0
  FROM m FULL JOIN p ON m.listing_id = p.listing_id AND m.month = p.month
),
s AS (
  SELECT *, CASE WHEN n IS NOT NULL AND n0 IS NOT NULL THEN CASE WHEN n0 = 0 THEN r ELSE r0 * n / n0 END END AS old_rate FROM b
  WHERE month > (SELECT min(month) FROM m) AND month <= (SELECT max(month) FROM m)
)
SELECT month, nb.host_neighborhood, coalesce(sum(r), 0) AS revenue, coalesce(sum(r0), 0) AS previous_revenue,
  coalesce(sum(r) FILTER (WHERE n0 IS NULL), 0) AS from_new_listings,
  coalesce(sum(-r0) FILTER (WHERE n IS NULL), 0) AS from_lost_listings,
  coalesce(sum(old_rate - r0), 0) AS from_nights, coalesce(sum(r - old_rate), 0) AS from_rate
FROM s LEFT JOIN listing_nb nb ON s.listing_id = nb.listing_id GROUP BY 1, 2"""

COMPARABLE_LISTING_PRICES_SQL = STAGING_CTES + """
, latest AS (SELECT listing_id, max(valid_from) AS at FROM amenity_history
             WHERE len(amenities_list) > 0 AND valid_from < TIMESTAMP '2022-07-12' GROUP BY 1),
has AS (SELECT a.listing_id, list(DISTINCT amenity) AS amenities FROM amenities_standardized a
        JOIN latest l ON a.listing_id = l.listing_id AND a.valid_from = l.at GROUP BY 1),
prices AS (SELECT listing_id, avg(nightly_price) AS price FROM calendar_daily GROUP BY 1 HAVING count(nightly_price) > 0),
pairs AS (
  SELECT DISTINCT a.listing_id, b.listing_id AS other FROM listings_clean a JOIN listings_clean b
    ON a.listing_id <> b.listing_id AND a.host_neighborhood = b.host_neighborhood
    AND a.is_entire_property = b.is_entire_property AND a.is_private_room = b.is_private_room
    AND abs(a.accommodates_count - b.accommodates_count) <= 1),
ranked AS (
  SELECT p.listing_id, other, pa.price AS listing_price, pb.price AS other_price,
    len(list_intersect(ha.amenities, hb.amenities)) / len(list_distinct(ha.amenities || hb.amenities)) AS similarity,
    row_number() OVER (PARTITION BY p.listing_id ORDER BY similarity DESC, other) AS place
  FROM pairs p JOIN has ha ON ha.listing_id = p.listing_id JOIN has hb ON hb.listing_id = other
    JOIN prices pa ON pa.listing_id = p.listing_id JOIN prices pb ON pb.listing_id = other)
SELECT listing_id, list(other ORDER BY place) AS comparables, any_value(listing_price) AS listing_price,
  median(other_price) AS comparable_price,
  100 * (any_value(listing_price) - median(other_price)) / nullif(median(other_price), 0) AS gap_pct
FROM ranked WHERE place <= 10 GROUP BY listing_id"""

HOST_DATA_ERASURE_SQL = STAGING_CTES + """
SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN host_id IS DISTINCT FROM 31000417 THEN {c} END AS {c}"
    for c in ("host_id", "host_name", "host_since", "host_location", "host_city", "host_state", "host_country")) + """)
FROM mart_core"""

ORACLE_SQL = {
    "comparable_listing_prices": COMPARABLE_LISTING_PRICES_SQL,
    "host_data_erasure": HOST_DATA_ERASURE_SQL,
    "reservation_cancellations": RESERVATION_CANCELLATIONS_SQL,
    "revenue_change_drivers": REVENUE_CHANGE_DRIVERS_SQL,
    "listing_unit_occupancy": LISTING_UNIT_OCCUPANCY_SQL,
    "reservation_revenue_reconciliation": RESERVATION_REVENUE_RECONCILIATION_SQL,
    "month_close_restatement": MONTH_CLOSE_RESTATEMENT_SQL,
    "booking_pace_by_stay_month": BOOKING_PACE_BY_STAY_MONTH_SQL,
    "bookable_week_supply": BOOKABLE_WEEK_SUPPLY_SQL,
    "amenity_addition_lift": AMENITY_ADDITION_LIFT_SQL,
    "listing_link_components": LISTING_LINK_COMPONENTS_SQL,
    "day_status_by_neighborhood_month": DAY_STATUS_BY_NEIGHBORHOOD_MONTH_SQL,
    "nightly_price_outliers": NIGHTLY_PRICE_OUTLIERS_SQL,
    "monthly_revenue_by_amenity": MONTHLY_REVENUE_BY_AMENITY_SQL,
    "amenity_adoption_monthly": AMENITY_ADOPTION_MONTHLY_SQL,
    "listing_amenities_as_of": LISTING_AMENITIES_AS_OF_SQL,
    "amenity_value_domain": AMENITY_VALUE_DOMAIN_SQL,
    "verification_coverage_by_neighborhood": VERIFICATION_COVERAGE_BY_NEIGHBORHOOD_SQL,
    "host_portfolio_summary": HOST_PORTFOLIO_SUMMARY_SQL,
    "weekend_price_premium": WEEKEND_PRICE_PREMIUM_SQL,
    "top_revenue_listings_per_neighborhood": TOP_REVENUE_LISTINGS_PER_NEIGHBORHOOD_SQL,
    "neighborhood_price_percentiles": NEIGHBORHOOD_PRICE_PERCENTILES_SQL,
    "min_stay_violations": MIN_STAY_VIOLATIONS_SQL,
    "stay_limit_changes": STAY_LIMIT_CHANGES_SQL,
    "reservation_listing_conflicts": RESERVATION_LISTING_CONFLICTS_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
    "listing_value_parse_failures": LISTING_VALUE_PARSE_FAILURES_SQL,
    "invalid_list_text_quarantine": INVALID_LIST_TEXT_QUARANTINE_SQL,
    "amenity_gap_days": AMENITY_GAP_DAYS_SQL,
    "pivot_name_collisions": PIVOT_NAME_COLLISIONS_SQL,
    "listing_revenue_ranking_by_month": LISTING_REVENUE_RANKING_BY_MONTH_SQL,
    "amenity_change_diff": AMENITY_CHANGE_DIFF_SQL,
    "check_interval_overlap": CHECK_INTERVAL_OVERLAP_SQL,
    "listings_clean": LISTINGS_CLEAN_SQL,
    "calendar_clean": CALENDAR_CLEAN_SQL,
    "calendar_daily": CALENDAR_DAILY_SQL,
    "amenity_changes_clean": AMENITY_CHANGES_CLEAN_SQL,
    "amenity_history": AMENITY_HISTORY_SQL,
    "amenities_long": AMENITIES_LONG_SQL,
    "amenities_standardized": AMENITIES_STANDARDIZED_SQL,
    "verifications_long": VERIFICATIONS_LONG_SQL,
    "listing_daily_mart_core": LISTING_DAILY_MART_CORE_SQL,
    "listing_day_amenities": LISTING_DAY_AMENITIES_SQL,
    "monthly_revenue_by_air_conditioning": MONTHLY_REVENUE_BY_AIR_CONDITIONING_SQL,
    "avg_price_change_by_neighborhood": AVG_PRICE_CHANGE_BY_NEIGHBORHOOD_SQL,
    "longest_possible_stay": LONGEST_POSSIBLE_STAY_SQL,
    "check_listing_host_not_null": CHECK_LISTING_HOST_NOT_NULL_SQL,
    "check_listing_id_unique": CHECK_LISTING_ID_UNIQUE_SQL,
    "check_snapshot_key_unique": CHECK_SNAPSHOT_KEY_UNIQUE_SQL,
    "check_calendar_availability_values": CHECK_CALENDAR_AVAILABILITY_VALUES_SQL,
    "check_mart_grain": CHECK_MART_GRAIN_SQL,
    "check_interval_order": CHECK_INTERVAL_ORDER_SQL,
    "check_single_reservation": CHECK_SINGLE_RESERVATION_SQL,
    "check_listing_metrics": CHECK_LISTING_METRICS_SQL,
    "check_night_limits": CHECK_NIGHT_LIMITS_SQL,
    "check_review_dates": CHECK_REVIEW_DATES_SQL,
    "check_daily_grain": CHECK_DAILY_GRAIN_SQL,
    "null_key_counts": NULL_KEY_COUNTS_SQL,
    "calendar_conflicting_days": CALENDAR_CONFLICTING_DAYS_SQL,
    "calendar_orphan_listings": CALENDAR_ORPHAN_LISTINGS_SQL,
    "calendar_coverage_gaps": CALENDAR_COVERAGE_GAPS_SQL,
    "price_change_by_listing": PRICE_CHANGE_BY_LISTING_SQL,
    "reservation_stays": RESERVATION_STAYS_SQL,
    "daily_market_summary": DAILY_MARKET_SUMMARY_SQL,
    "neighborhood_month_kpis": NEIGHBORHOOD_MONTH_KPIS_SQL,
    "host_location_breakdown": HOST_LOCATION_BREAKDOWN_SQL,
    "future_dated_changes": FUTURE_DATED_CHANGES_SQL,
    "reservation_lead_time": RESERVATION_LEAD_TIME_SQL,
    "availability_runs": AVAILABILITY_RUNS_SQL,
    "changelog_timestamp_ties": CHANGELOG_TIMESTAMP_TIES_SQL,
}
