"""The core jobs restated as plain SQL, for checking the Spark plans.

Each constant is a DuckDB query over views named ``closure_records``,
``business_pages`` and ``compensation_policies``. The SQL takes the obvious
route (expand every closure into one row per day, rank records with a window),
which the Spark jobs deliberately avoid; agreement between the two is the
test. DuckDB-specific spellings: ``trim(x, ' ')`` trims U+0020 only (plain
``trim`` also strips no-break spaces), and bounds are ordered before
``generate_series``, which yields nothing for inverted bounds.
"""

# Clean closures: strict integers and timestamps, blank to NULL, sentinels.
_CLEAN_CLOSURES_CTE = r"""
typed_closures AS (
  SELECT
    CASE WHEN regexp_full_match(trim(ID, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(ID, ' ') AS INTEGER) END AS ObjectId,
    CASE WHEN regexp_full_match(trim(id_rechov, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_rechov, ' ') AS INTEGER) END AS StreetClosureId,
    nullif(CASE WHEN regexp_full_match(trim(me_k_rechov, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(me_k_rechov, ' ') AS INTEGER) END, 0) AS FromStreetCode,
    CASE WHEN nullif(trim(me_shem_rechov, ' '), '') = '0' THEN NULL ELSE nullif(trim(me_shem_rechov, ' '), '') END AS FromStreetName,
    nullif(CASE WHEN regexp_full_match(trim(ad_k_rechov, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(ad_k_rechov, ' ') AS INTEGER) END, 0) AS ToStreetCode,
    CASE WHEN nullif(trim(ad_shem_rechov, ' '), '') = '0' THEN NULL ELSE nullif(trim(ad_shem_rechov, ' '), '') END AS ToStreetName,
    CASE WHEN regexp_full_match(tr_from, '\d{2}/\d{2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(tr_from, '%d/%m/%Y %H:%M') END AS ClosureStartTimestamp,
    coalesce(
      CASE WHEN regexp_full_match(tr_to, '\d{2}/\d{2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(tr_to, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_full_match(tr_from, '\d{2}/\d{2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(tr_from, '%d/%m/%Y %H:%M') END
    ) AS ClosureEndTimestamp,
    CASE WHEN regexp_full_match(trim(k_sug, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(k_sug, ' ') AS INTEGER) END AS ClosureTypeId,
    nullif(trim(t_sug, ' '), '') AS ClosureTypeName,
    CASE WHEN regexp_full_match(trim(k_sgira, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(k_sgira, ' ') AS INTEGER) END AS ClosureCode,
    nullif(trim(shaot, ' '), '') AS ClosureDescription,
    nullif(trim(sw_laila, ' '), '') AS NightClosureRaw
  FROM closure_records
),
clean_closures AS (
  SELECT * FROM typed_closures
  WHERE FromStreetCode IS NOT NULL AND FromStreetName IS NOT NULL
    AND ToStreetCode IS NOT NULL AND ToStreetName IS NOT NULL
)"""

# Clean businesses: flattened, typed, data filter, latest record per id.
_CLEAN_BUSINESSES_CTE = r"""
records AS (
  SELECT page_id, unnest(features) AS f FROM business_pages
),
typed_records AS (
  SELECT
    page_id,
    CAST(f.attributes.OBJECTID AS BIGINT) AS ObjectId,
    CASE WHEN regexp_full_match(f.attributes.date_import, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(f.attributes.date_import, '%d/%m/%Y %H:%M:%S') END AS ImportDate,
    CAST(f.attributes.id_esek AS BIGINT) AS BusinessId,
    trim(f.attributes.ms_bayit, ' ') AS HouseNumber,
    trim(f.attributes.ms_mezahe_machzik_rashi, ' ') AS MainOwnerId,
    trim(f.attributes.shem_machzik_rashi, ' ') AS MainOwnerName,
    trim(f.attributes.shem_rechov, ' ') AS StreetName,
    CAST(f.attributes.shetach AS DOUBLE) AS Area,
    trim(f.attributes.shimush, ' ') AS Usage,
    TRY_CAST(f.attributes.sw_taun_rishui AS INTEGER) AS RequiresLicense,
    CASE WHEN f.attributes.tr_hakama <> 0 THEN CAST(epoch_ms(f.attributes.tr_hakama) AS DATE) END AS EstablishmentDate,
    CAST(f.attributes.x_coord AS DOUBLE) AS XCoordinate,
    CAST(f.attributes.y_coord AS DOUBLE) AS YCoordinate,
    CAST(f.geometry.x AS DOUBLE) AS GeometryX,
    CAST(f.geometry.y AS DOUBLE) AS GeometryY
  FROM records
),
data_records AS (
  SELECT * FROM typed_records
  WHERE ImportDate IS NOT NULL OR HouseNumber IS NOT NULL OR MainOwnerName IS NOT NULL
     OR StreetName IS NOT NULL OR Area IS NOT NULL OR Usage IS NOT NULL
     OR RequiresLicense IS NOT NULL OR EstablishmentDate IS NOT NULL
     OR XCoordinate IS NOT NULL OR YCoordinate IS NOT NULL
     OR GeometryX IS NOT NULL OR GeometryY IS NOT NULL
),
clean_businesses AS (
  SELECT * EXCLUDE (page_id, rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY BusinessId ORDER BY ImportDate DESC NULLS LAST, ObjectId DESC NULLS LAST) AS rn
    FROM data_records)
  WHERE rn = 1
)"""

# Closed street days for 2023 by brute-force day expansion.
_STREET_DAYS_CTE = r"""
counting AS (
  SELECT StreetClosureId, FromStreetName, ToStreetName,
         CAST(greatest(ClosureStartTimestamp, TIMESTAMP '2023-01-01 00:00:00') AS DATE) AS d1,
         CAST(least(ClosureEndTimestamp, TIMESTAMP '2023-12-31 00:00:00') AS DATE) AS d2
  FROM clean_closures
  WHERE ClosureStartTimestamp IS NOT NULL
    AND ClosureEndTimestamp >= TIMESTAMP '2023-01-01 00:00:00'
    AND ClosureStartTimestamp <= TIMESTAMP '2023-12-31 00:00:00'
),
ends AS (
  SELECT StreetClosureId, FromStreetName AS StreetName, d1, d2 FROM counting
  UNION
  SELECT StreetClosureId, ToStreetName AS StreetName, d1, d2 FROM counting
),
kept AS (
  SELECT StreetClosureId, StreetName, d1, d2 FROM (
    SELECT *, row_number() OVER (PARTITION BY StreetClosureId, StreetName ORDER BY d1, d2) AS rn FROM ends)
  WHERE rn = 1
),
street_days AS (
  SELECT StreetName,
         CAST(unnest(generate_series(CAST(least(d1, d2) AS TIMESTAMP), CAST(greatest(d1, d2) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS ClosureDate
  FROM kept
)"""

_BUSINESS_TOTALS_CTE = r"""
street_counts AS (
  SELECT StreetName, count(DISTINCT ClosureDate) AS days FROM street_days GROUP BY StreetName
),
business_totals AS (
  SELECT b.BusinessId, b.StreetName, b.Area,
         CAST(s.days AS BIGINT) AS CompensatedDays,
         s.days * least(b.Area * 100.0, 10000.0) AS TotalCompensation
  FROM clean_businesses b JOIN street_counts s ON b.StreetName = s.StreetName
)"""

CLEAN_CLOSURES_SQL = f"WITH {_CLEAN_CLOSURES_CTE}\nSELECT * FROM clean_closures"

INVERTED_CLOSURES_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}
SELECT * FROM clean_closures WHERE ClosureEndTimestamp < ClosureStartTimestamp"""

CLEAN_BUSINESSES_SQL = f"WITH {_CLEAN_BUSINESSES_CTE}\nSELECT * FROM clean_businesses"

STREET_CLOSURE_DAYS_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}, {_STREET_DAYS_CTE}
SELECT StreetName, ClosureDate, CAST(count(*) AS BIGINT) AS ClosureCount
FROM street_days GROUP BY StreetName, ClosureDate"""

STREET_CLOSED_DAY_COUNTS_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}, {_STREET_DAYS_CTE}
SELECT StreetName, CAST(count(DISTINCT ClosureDate) AS BIGINT) AS ClosedDays,
       min(ClosureDate) AS FirstDay, max(ClosureDate) AS LastDay
FROM street_days GROUP BY StreetName"""

DAILY_BUSINESS_COMPENSATION_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}, {_STREET_DAYS_CTE}, {_CLEAN_BUSINESSES_CTE}
SELECT DISTINCT b.BusinessId, b.StreetName, b.Area, d.ClosureDate,
       least(b.Area * 100.0, 10000.0) AS DailyCompensation
FROM clean_businesses b JOIN street_days d ON b.StreetName = d.StreetName"""

BUSINESS_COMPENSATION_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}, {_STREET_DAYS_CTE}, {_CLEAN_BUSINESSES_CTE},
{_BUSINESS_TOTALS_CTE}
SELECT BusinessId, StreetName, Area, CompensatedDays, TotalCompensation,
       CASE WHEN Area > 0 THEN TotalCompensation / Area END AS CostPerArea,
       TotalCompensation / CompensatedDays AS AverageDailyCompensation
FROM business_totals"""

STREET_COMPENSATION_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}, {_STREET_DAYS_CTE}, {_CLEAN_BUSINESSES_CTE},
{_BUSINESS_TOTALS_CTE}
SELECT StreetName,
       CAST(count(DISTINCT BusinessId) AS BIGINT) AS AffectedBusinesses,
       sum(Area) AS TotalBusinessArea,
       CAST(sum(CompensatedDays) AS BIGINT) AS CompensatedBusinessDays,
       sum(TotalCompensation) AS TotalCompensation,
       CASE WHEN sum(Area) > 0 THEN sum(TotalCompensation) / sum(Area) END AS CostPerArea,
       CASE WHEN count(DISTINCT BusinessId) > 0
            THEN sum(TotalCompensation) / count(DISTINCT BusinessId) END AS AverageCompensationPerBusiness
FROM business_totals GROUP BY StreetName"""

BUSINESS_DAILY_RATES_SQL = f"""WITH {_CLEAN_BUSINESSES_CTE}
SELECT BusinessId, StreetName, Area, least(Area * 100.0, 10000.0) AS DailyCompensation,
       least(Area * 100.0, 10000.0) = 10000.0 AS AtCap
FROM clean_businesses"""


# ---------------------------------------------------------------- policies

def _policy_relation(period_start: str, period_end: str, include_last_day: bool, null_area: str,
                     inverted: str, repeated_ids: str, policy_id: int = 1) -> str:
    return (f"(SELECT {policy_id}::BIGINT AS policy_id, DATE '{period_start}' AS period_start, "
            f"DATE '{period_end}' AS period_end, 100.0::DOUBLE AS daily_rate, 10000.0::DOUBLE AS daily_cap, "
            f"{str(include_last_day).upper()} AS include_last_day, '{null_area}' AS null_area, "
            f"'{inverted}' AS inverted, '{repeated_ids}' AS repeated_ids)")


def _policy_business_sql(policies: str, with_policy: bool) -> str:
    """Business compensation for every policy row of ``policies``."""
    pid = "policy_id, " if with_policy else ""
    return f"""WITH {_CLEAN_CLOSURES_CTE}, {_CLEAN_BUSINESSES_CTE},
policies AS (SELECT * FROM {policies}),
pcounting AS (
  SELECT p.policy_id, p.repeated_ids, c.StreetClosureId, c.FromStreetName, c.ToStreetName,
         CAST(greatest(c.ClosureStartTimestamp, CAST(p.period_start AS TIMESTAMP)) AS DATE) AS d1,
         CAST(least(c.ClosureEndTimestamp, CAST(p.period_end AS TIMESTAMP)) AS DATE) AS d2,
         row_number() OVER () AS rid
  FROM clean_closures c, policies p
  WHERE c.ClosureStartTimestamp IS NOT NULL
    AND c.ClosureEndTimestamp >= CAST(p.period_start AS TIMESTAMP)
    AND (c.ClosureStartTimestamp <= CAST(p.period_end AS TIMESTAMP)
         OR (p.include_last_day AND c.ClosureStartTimestamp < CAST(p.period_end AS TIMESTAMP) + INTERVAL 1 DAY))
    AND NOT (p.inverted = 'drop' AND c.ClosureEndTimestamp < c.ClosureStartTimestamp)
),
pends AS (
  SELECT policy_id, repeated_ids, rid, StreetClosureId, FromStreetName AS StreetName, d1, d2 FROM pcounting
  UNION
  SELECT policy_id, repeated_ids, rid, StreetClosureId, ToStreetName AS StreetName, d1, d2 FROM pcounting
),
pkept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id, StreetClosureId, StreetName ORDER BY d1, d2) AS rn
    FROM pends)
  WHERE repeated_ids = 'keep_all' OR rn = 1
),
pdays AS (
  SELECT DISTINCT policy_id, StreetName,
         CAST(unnest(generate_series(CAST(least(d1, d2) AS TIMESTAMP), CAST(greatest(d1, d2) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS ClosureDate
  FROM pkept
),
pcounts AS (SELECT policy_id, StreetName, count(*) AS days FROM pdays GROUP BY ALL),
ptotals AS (
  SELECT s.policy_id, b.BusinessId, b.StreetName, b.Area, CAST(s.days AS BIGINT) AS CompensatedDays,
         s.days * CASE WHEN p.null_area = 'null' AND (b.Area IS NULL OR isnan(b.Area)) THEN NULL
                       ELSE least(b.Area * p.daily_rate, p.daily_cap) END AS TotalCompensation
  FROM clean_businesses b JOIN pcounts s ON b.StreetName = s.StreetName
  JOIN policies p ON p.policy_id = s.policy_id
)
SELECT {pid}BusinessId, StreetName, Area, CompensatedDays, TotalCompensation,
       CASE WHEN Area > 0 THEN TotalCompensation / Area END AS CostPerArea,
       TotalCompensation / CompensatedDays AS AverageDailyCompensation
FROM ptotals"""


COMPENSATION_INCLUDE_LAST_DAY_SQL = _policy_business_sql(
    _policy_relation("2023-01-01", "2023-12-31", True, "cap", "pay", "one"), False)
COMPENSATION_UNPAID_NULL_AREA_SQL = _policy_business_sql(
    _policy_relation("2023-01-01", "2023-12-31", False, "null", "pay", "one"), False)
COMPENSATION_DROP_INVERTED_SQL = _policy_business_sql(
    _policy_relation("2023-01-01", "2023-12-31", False, "cap", "drop", "one"), False)
COMPENSATION_KEEP_REPEATED_IDS_SQL = _policy_business_sql(
    _policy_relation("2023-01-01", "2023-12-31", False, "cap", "pay", "keep_all"), False)
COMPENSATION_BY_POLICY_SQL = _policy_business_sql("compensation_policies", True)

STREET_COMPENSATION_BY_POLICY_SQL = f"""WITH per_business AS ({COMPENSATION_BY_POLICY_SQL})
SELECT policy_id, StreetName,
       CAST(count(DISTINCT BusinessId) AS BIGINT) AS AffectedBusinesses,
       sum(Area) AS TotalBusinessArea,
       CAST(sum(CompensatedDays) AS BIGINT) AS CompensatedBusinessDays,
       sum(TotalCompensation) AS TotalCompensation,
       CASE WHEN sum(Area) > 0 THEN sum(TotalCompensation) / sum(Area) END AS CostPerArea,
       CASE WHEN count(DISTINCT BusinessId) > 0
            THEN sum(TotalCompensation) / count(DISTINCT BusinessId) END AS AverageCompensationPerBusiness
FROM per_business GROUP BY policy_id, StreetName"""

STREET_COMPENSATION_CHANGE_SQL = f"""WITH s AS ({STREET_COMPENSATION_BY_POLICY_SQL})
SELECT StreetName,
       max(CASE WHEN policy_id = 3 THEN TotalCompensation END) AS Total2022,
       max(CASE WHEN policy_id = 1 THEN TotalCompensation END) AS Total2023,
       coalesce(max(CASE WHEN policy_id = 1 THEN TotalCompensation END), 0)
         - coalesce(max(CASE WHEN policy_id = 3 THEN TotalCompensation END), 0) AS Change
FROM s WHERE policy_id IN (1, 3) GROUP BY StreetName"""

# ---------------------------------------------------------------- reports

_DAILY_CTE = r"""
daily AS (
  SELECT DISTINCT b.BusinessId, b.StreetName, b.Area, d.ClosureDate,
         least(b.Area * 100.0, 10000.0) AS DailyCompensation, b.EstablishmentDate
  FROM clean_businesses b JOIN street_days d ON b.StreetName = d.StreetName
),
day_counts AS (
  SELECT StreetName, ClosureDate, count(*) AS ClosureCount FROM street_days GROUP BY ALL
)"""

_ALL_CTES = f"{_CLEAN_CLOSURES_CTE}, {_STREET_DAYS_CTE}, {_CLEAN_BUSINESSES_CTE}, {_BUSINESS_TOTALS_CTE}, {_DAILY_CTE}"

DAILY_PAYOUT_CALENDAR_SQL = f"""WITH {_ALL_CTES}
SELECT ClosureDate, CAST(count(*) AS BIGINT) AS AffectedBusinesses, sum(DailyCompensation) AS Amount
FROM daily GROUP BY ClosureDate"""

MONTHLY_BUSINESS_COMPENSATION_SQL = f"""WITH {_ALL_CTES}
SELECT BusinessId, CAST(date_trunc('month', ClosureDate) AS DATE) AS Month,
       CAST(count(*) AS BIGINT) AS Days, sum(DailyCompensation) AS Amount
FROM daily GROUP BY ALL"""

MONTHLY_STREET_CLOSED_DAYS_SQL = f"""WITH {_ALL_CTES}
SELECT StreetName, CAST(date_trunc('month', ClosureDate) AS DATE) AS Month,
       CAST(count(DISTINCT ClosureDate) AS BIGINT) AS ClosedDays
FROM street_days GROUP BY ALL"""

DAILY_CLOSED_STREET_COUNTS_SQL = f"""WITH {_ALL_CTES}
SELECT ClosureDate, CAST(count(DISTINCT StreetName) AS BIGINT) AS ClosedStreets,
       CAST(sum(ClosureCount) AS BIGINT) AS Closures
FROM day_counts GROUP BY ClosureDate"""

CUMULATIVE_STREET_COMPENSATION_SQL = f"""WITH {_ALL_CTES},
per_day AS (SELECT StreetName, ClosureDate, sum(DailyCompensation) AS DayAmount FROM daily GROUP BY ALL)
SELECT StreetName, ClosureDate, DayAmount,
       sum(DayAmount) OVER (PARTITION BY StreetName ORDER BY ClosureDate
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumulativeAmount
FROM per_day"""

OVERLAPPING_CLOSURE_DAYS_SQL = f"""WITH {_ALL_CTES}
SELECT d.BusinessId, CAST(count(*) AS BIGINT) AS OverlapDays,
       CAST(sum(c.ClosureCount - 1) AS BIGINT) AS ExtraClosureDays,
       sum(c.ClosureCount - 1) * any_value(d.DailyCompensation) AS AmountAvoided
FROM daily d JOIN day_counts c ON d.StreetName = c.StreetName AND d.ClosureDate = c.ClosureDate
WHERE c.ClosureCount >= 2
GROUP BY d.BusinessId"""

PAID_BEFORE_ESTABLISHMENT_SQL = f"""WITH {_ALL_CTES}
SELECT BusinessId, any_value(EstablishmentDate) AS EstablishmentDate,
       CAST(count(*) AS BIGINT) AS DaysBefore, sum(DailyCompensation) AS AmountBefore
FROM daily WHERE EstablishmentDate IS NOT NULL AND ClosureDate < EstablishmentDate
GROUP BY BusinessId"""

CLOSED_STREETS_WITHOUT_BUSINESSES_SQL = f"""WITH {_ALL_CTES}
SELECT StreetName, CAST(count(DISTINCT ClosureDate) AS BIGINT) AS ClosedDays
FROM street_days
WHERE StreetName NOT IN (SELECT StreetName FROM clean_businesses WHERE StreetName IS NOT NULL)
GROUP BY StreetName"""

COMPENSATION_BY_USAGE_SQL = f"""WITH {_ALL_CTES}
SELECT b.Usage, CAST(count(*) AS BIGINT) AS Businesses, CAST(sum(t.CompensatedDays) AS BIGINT) AS Days,
       sum(t.TotalCompensation) AS Total
FROM business_totals t JOIN clean_businesses b ON t.BusinessId IS NOT DISTINCT FROM b.BusinessId
GROUP BY b.Usage"""

COMPENSATION_BY_OWNER_SQL = f"""WITH {_ALL_CTES}
SELECT b.MainOwnerId, CAST(count(*) AS BIGINT) AS Businesses, CAST(sum(t.CompensatedDays) AS BIGINT) AS Days,
       sum(t.TotalCompensation) AS Total,
       coalesce(list_sort(list_distinct(list(b.MainOwnerName) FILTER (WHERE b.MainOwnerName IS NOT NULL))),
                []) AS Names
FROM business_totals t JOIN clean_businesses b ON t.BusinessId IS NOT DISTINCT FROM b.BusinessId
WHERE b.MainOwnerId IS NOT NULL AND b.MainOwnerId <> ''
GROUP BY b.MainOwnerId"""

RECONCILE_GOLD_TOTALS_SQL = f"""WITH {_ALL_CTES},
streets AS (
  SELECT StreetName, sum(TotalCompensation) AS t, sum(CompensatedDays) AS d FROM business_totals GROUP BY 1),
b AS (SELECT count(*) AS n, sum(TotalCompensation) AS t, CAST(sum(CompensatedDays) AS BIGINT) AS d FROM business_totals),
s AS (SELECT count(*) AS n, sum(t) AS t, CAST(sum(d) AS BIGINT) AS d FROM streets)
SELECT CAST(b.n AS BIGINT) AS BusinessRows, CAST(s.n AS BIGINT) AS StreetRows, b.t AS BusinessTotal,
       s.t AS StreetTotal, b.d AS BusinessDays, s.d AS StreetDays,
       b.d = s.d AND abs(b.t - s.t) <= 1e-9 * greatest(abs(b.t), abs(s.t)) AS Consistent
FROM b, s"""

# Outer Unicode white space: ASCII space characters, separators (U+00A0 and
# the other Zs, U+2028, U+2029) and U+0085.
_OUTER_WS = r"'^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$'"

UNMATCHED_BUSINESSES_SQL = f"""WITH {_ALL_CTES},
closed AS (SELECT DISTINCT StreetName FROM street_days),
forms AS (SELECT DISTINCT lower(regexp_replace(StreetName, {_OUTER_WS}, '', 'g')) AS f FROM closed)
SELECT b.BusinessId, b.StreetName,
       CASE WHEN b.StreetName IS NULL OR b.StreetName = '' THEN 'no_street'
            WHEN lower(regexp_replace(b.StreetName, {_OUTER_WS}, '', 'g')) IN (SELECT f FROM forms) THEN 'spelling'
            ELSE 'not_closed' END AS Reason
FROM clean_businesses b
WHERE b.StreetName IS NULL OR b.StreetName NOT IN (SELECT StreetName FROM closed)"""

INCOMPLETE_CLOSURES_SQL = f"""WITH {_CLEAN_CLOSURES_CTE.replace('FROM closure_records', ', ID AS raw_id, source_file FROM closure_records', 1)}
SELECT raw_id AS ID, source_file,
       concat_ws(',', CASE WHEN FromStreetCode IS NULL THEN 'FromStreetCode' END,
                      CASE WHEN FromStreetName IS NULL THEN 'FromStreetName' END,
                      CASE WHEN ToStreetCode IS NULL THEN 'ToStreetCode' END,
                      CASE WHEN ToStreetName IS NULL THEN 'ToStreetName' END) AS missing
FROM typed_closures
WHERE FromStreetCode IS NULL OR FromStreetName IS NULL OR ToStreetCode IS NULL OR ToStreetName IS NULL"""

LATE_CLOSURE_RECORDS_SQL = f"""WITH {_CLEAN_CLOSURES_CTE.replace('FROM closure_records', ', ID AS raw_id, source_file, ingested_at FROM closure_records', 1)}
SELECT raw_id AS ID, source_file, ingested_at, ClosureEndTimestamp,
       CAST(date_diff('day', CAST(ClosureEndTimestamp AS DATE), CAST(ingested_at AS DATE)) AS INTEGER) AS days_late
FROM clean_closures WHERE ingested_at > ClosureEndTimestamp"""

DUPLICATE_CLOSURE_RECORDS_SQL = r"""
SELECT ID, id_rechov, me_k_rechov, me_shem_rechov, ad_k_rechov, ad_shem_rechov, tr_from, tr_to, k_sug, t_sug,
       k_sgira, shaot, sw_laila, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files, min(ingested_at) AS first_ingested_at
FROM closure_records
GROUP BY ALL HAVING count(*) > 1"""

CLOSURE_DURATION_BY_TYPE_SQL = f"""WITH {_CLEAN_CLOSURES_CTE},
h AS (SELECT ClosureTypeId, epoch(ClosureEndTimestamp - ClosureStartTimestamp) / 3600.0 AS hours
      FROM clean_closures
      WHERE ClosureStartTimestamp IS NOT NULL AND ClosureEndTimestamp IS NOT NULL
        AND ClosureEndTimestamp >= ClosureStartTimestamp)
SELECT ClosureTypeId, CAST(count(*) AS BIGINT) AS Closures, sum(hours) AS TotalHours, avg(hours) AS AvgHours,
       max(hours) AS MaxHours
FROM h GROUP BY ClosureTypeId"""

CLOSURE_PERMIT_SUMMARY_SQL = f"""WITH {_CLEAN_CLOSURES_CTE},
names AS (SELECT StreetClosureId, FromStreetName AS n FROM clean_closures
          UNION SELECT StreetClosureId, ToStreetName FROM clean_closures)
SELECT c.StreetClosureId, CAST(count(*) AS BIGINT) AS Rows,
       (SELECT list_sort(list(n)) FROM names WHERE names.StreetClosureId = c.StreetClosureId) AS Streets,
       min(ClosureStartTimestamp) AS FirstStart, max(ClosureEndTimestamp) AS LastEnd
FROM clean_closures c WHERE c.StreetClosureId IS NOT NULL GROUP BY c.StreetClosureId"""

STREET_CODE_NAME_CONFLICTS_SQL = f"""WITH {_CLEAN_CLOSURES_CTE},
ends AS (SELECT FromStreetCode AS code, FromStreetName AS name FROM clean_closures
         UNION ALL SELECT ToStreetCode, ToStreetName FROM clean_closures)
SELECT code AS StreetCode, list_sort(list(DISTINCT name)) AS names, CAST(count(*) AS BIGINT) AS uses
FROM ends WHERE code IS NOT NULL AND name IS NOT NULL
GROUP BY code HAVING count(DISTINCT name) > 1"""

RAW_ROW_COUNTS_SQL = f"""WITH {_CLEAN_BUSINESSES_CTE}
SELECT 'raw_closures' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM closure_records
UNION ALL SELECT 'raw_business_documents', count(*) FROM business_pages WHERE features IS NOT NULL
UNION ALL SELECT 'clean_businesses', count(*) FROM clean_businesses"""

FAILED_REGISTER_PAGES_SQL = r"""
SELECT page_id, source_file, fetched_at, error.code AS error_code, error.message AS error_message
FROM business_pages WHERE features IS NULL OR error IS NOT NULL"""

EMPTY_BUSINESS_RECORDS_SQL = f"""WITH {_CLEAN_BUSINESSES_CTE}
SELECT page_id, ObjectId AS OBJECTID, BusinessId AS id_esek FROM typed_records
WHERE NOT (ImportDate IS NOT NULL OR HouseNumber IS NOT NULL OR MainOwnerName IS NOT NULL
     OR StreetName IS NOT NULL OR Area IS NOT NULL OR Usage IS NOT NULL
     OR RequiresLicense IS NOT NULL OR EstablishmentDate IS NOT NULL
     OR XCoordinate IS NOT NULL OR YCoordinate IS NOT NULL
     OR GeometryX IS NOT NULL OR GeometryY IS NOT NULL)"""

SUPERSEDED_BUSINESS_VERSIONS_SQL = f"""WITH {_CLEAN_BUSINESSES_CTE}
SELECT d.page_id, d.ObjectId, d.BusinessId, d.ImportDate, k.ObjectId AS KeptObjectId,
       coalesce(d.ImportDate = k.ImportDate, FALSE) AS SameImportDate
FROM data_records d JOIN clean_businesses k ON d.BusinessId IS NOT DISTINCT FROM k.BusinessId
WHERE d.ObjectId IS DISTINCT FROM k.ObjectId"""

BUSINESS_STREET_CHANGES_SQL = f"""WITH {_CLEAN_BUSINESSES_CTE}
SELECT d.BusinessId, any_value(k.StreetName) AS CurrentStreet,
       list_sort(list(DISTINCT d.StreetName) FILTER (WHERE d.StreetName IS NOT NULL)) AS Streets,
       CAST(count(DISTINCT d.ObjectId) AS BIGINT) AS Versions
FROM data_records d LEFT JOIN clean_businesses k ON d.BusinessId = k.BusinessId
WHERE d.BusinessId IS NOT NULL
GROUP BY d.BusinessId HAVING count(DISTINCT d.StreetName) > 1"""

REGISTER_COMPLETENESS_CHECK_SQL = r"""
WITH recs AS (SELECT unnest(features) AS f FROM business_pages),
last_good AS (SELECT coalesce(exceededTransferLimit, FALSE) AS more FROM business_pages
              WHERE NOT (features IS NULL OR error IS NOT NULL) ORDER BY page_id DESC LIMIT 1),
t AS (
  SELECT (SELECT count(*) FROM business_pages) AS Pages,
         (SELECT count(*) FROM business_pages WHERE features IS NULL OR error IS NOT NULL) AS FailedPages,
         (SELECT count(*) FROM business_pages WHERE len(features) = 0) AS EmptyPages,
         (SELECT count(*) FROM recs) AS Records,
         (SELECT count(DISTINCT f.attributes.OBJECTID) FROM recs) AS DistinctObjectIds,
         coalesce((SELECT more FROM last_good), FALSE) AS LastPageHasMore)
SELECT CAST(Pages AS BIGINT) AS Pages, CAST(FailedPages AS BIGINT) AS FailedPages,
       CAST(EmptyPages AS BIGINT) AS EmptyPages, CAST(Records AS BIGINT) AS Records,
       CAST(DistinctObjectIds AS BIGINT) AS DistinctObjectIds, LastPageHasMore,
       FailedPages = 0 AND NOT LastPageHasMore AS Complete
FROM t"""

RAW_CLOSURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count({c}) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim({c}, ' ') = '') AS BIGINT) AS blank_count,
       CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, CAST(max(length({c})) AS INTEGER) AS max_length
FROM closure_records"""
    for c in ("ID", "id_rechov", "me_k_rechov", "me_shem_rechov", "ad_k_rechov", "ad_shem_rechov",
              "tr_from", "tr_to", "k_sug", "t_sug", "k_sgira", "shaot", "sw_laila"))

STREET_NAME_VARIANTS_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}, {_CLEAN_BUSINESSES_CTE},
names AS (
  SELECT FromStreetName AS name, 1 AS c, 0 AS b FROM clean_closures
  UNION ALL SELECT ToStreetName, 1, 0 FROM clean_closures
  UNION ALL SELECT StreetName, 0, 1 FROM clean_businesses WHERE StreetName IS NOT NULL),
per_name AS (SELECT name, sum(c) AS c, sum(b) AS b FROM names GROUP BY name),
normal AS (SELECT *, lower(regexp_replace(name, {_OUTER_WS}, '', 'g')) AS normalized_name FROM per_name)
SELECT normalized_name, CAST(count(*) AS BIGINT) AS variants, list_sort(list(name)) AS forms,
       CAST(sum(c) AS BIGINT) AS closure_uses, CAST(sum(b) AS BIGINT) AS business_uses
FROM normal WHERE normalized_name <> '' GROUP BY normalized_name HAVING count(*) >= 2"""

REPEATED_REGISTER_RECORDS_SQL = r"""
WITH recs AS (SELECT page_id, unnest(features) AS f FROM business_pages)
SELECT f.attributes.OBJECTID AS OBJECTID, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT page_id) AS BIGINT) AS pages,
       count(DISTINCT CAST(f AS VARCHAR)) = 1 AS identical
FROM recs WHERE f.attributes.OBJECTID IS NOT NULL
GROUP BY f.attributes.OBJECTID HAVING count(*) > 1"""

CONFLICTING_CLOSURE_IDS_SQL = f"""WITH {_CLEAN_CLOSURES_CTE}, {_STREET_DAYS_CTE}
SELECT StreetClosureId, StreetName, CAST(count(DISTINCT (d1, d2)) AS BIGINT) AS Ranges,
       min(struct_pack(a := d1, b := d2)).a AS KeptFirst, min(struct_pack(a := d1, b := d2)).b AS KeptSecond
FROM ends GROUP BY StreetClosureId, StreetName HAVING count(DISTINCT (d1, d2)) > 1"""

RANKED_BUSINESS_COMPENSATION_SQL = f"""WITH b AS ({BUSINESS_COMPENSATION_SQL})
SELECT *, row_number() OVER (ORDER BY TotalCompensation DESC NULLS LAST, BusinessId ASC NULLS LAST) AS Rank
FROM b"""

RANKED_STREET_COMPENSATION_SQL = f"""WITH s AS ({STREET_COMPENSATION_SQL})
SELECT *, row_number() OVER (ORDER BY TotalCompensation DESC NULLS LAST, StreetName ASC) AS Rank FROM s"""

QUARANTINE_UNPARSEABLE_CLOSURES_SQL = "\nUNION ALL\n".join(
    [f"""SELECT ID, source_file, '{c}' AS field, {c} AS raw_value FROM closure_records
WHERE {c} IS NOT NULL AND trim({c}, ' ') <> ''
  AND NOT (regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim({c}, ' ') AS INTEGER) IS NOT NULL)"""
     for c in ("ID", "id_rechov", "me_k_rechov", "ad_k_rechov", "k_sug", "k_sgira")]
    + [f"""SELECT ID, source_file, '{c}' AS field, {c} AS raw_value FROM closure_records
WHERE {c} IS NOT NULL AND trim({c}, ' ') <> ''
  AND NOT coalesce(regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
                   AND try_strptime({c}, '%d/%m/%Y %H:%M') IS NOT NULL, FALSE)"""
       for c in ("tr_from", "tr_to")])

RAW_CLOSURE_LINES_SQL = r"""
SELECT ID, id_rechov, me_k_rechov, me_shem_rechov, ad_k_rechov, ad_shem_rechov, tr_from, tr_to, k_sug, t_sug,
       k_sgira, shaot, sw_laila, source_file
FROM closure_records"""

RAW_CLOSURE_ROWS_SQL = "SELECT * FROM closure_records"

CLEAN_CLOSURES_BY_RECORD_SQL = f"""WITH {_CLEAN_CLOSURES_CTE.replace('FROM closure_records', ', source_file FROM closure_records', 1)}
SELECT * EXCLUDE (source_file, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ObjectId ORDER BY source_file DESC) AS rn FROM clean_closures)
WHERE rn = 1"""

FLATTEN_BUSINESS_FEATURES_SQL = r"""
WITH recs AS (SELECT page_id, unnest(features) AS f FROM business_pages)
SELECT page_id, f.attributes.OBJECTID AS OBJECTID, f.attributes.date_import AS date_import,
       f.attributes.id_esek AS id_esek, f.attributes.ms_bayit AS ms_bayit,
       f.attributes.ms_mezahe_machzik_rashi AS ms_mezahe_machzik_rashi,
       f.attributes.shem_machzik_rashi AS shem_machzik_rashi, f.attributes.shem_rechov AS shem_rechov,
       f.attributes.shetach AS shetach, f.attributes.shimush AS shimush,
       f.attributes.sw_taun_rishui AS sw_taun_rishui, f.attributes.tr_hakama AS tr_hakama,
       f.attributes.x_coord AS x_coord, f.attributes.y_coord AS y_coord,
       f.geometry.x AS geometry_x, f.geometry.y AS geometry_y
FROM recs"""

POLICY_COST_SUMMARY_SQL = f"""WITH per_business AS ({COMPENSATION_BY_POLICY_SQL})
SELECT policy_id, CAST(count(*) AS BIGINT) AS Businesses, CAST(count(DISTINCT StreetName) AS BIGINT) AS Streets,
       CAST(sum(CompensatedDays) AS BIGINT) AS Days, sum(TotalCompensation) AS Total
FROM per_business GROUP BY policy_id"""

CLOSURE_QUARANTINE_SUMMARY_SQL = f"""WITH q AS ({QUARANTINE_UNPARSEABLE_CLOSURES_SQL})
SELECT source_file, field, CAST(count(*) AS BIGINT) AS BadValues, min(raw_value) AS Example
FROM q GROUP BY source_file, field"""

STREET_CLOSURE_HOTSPOTS_SQL = f"""WITH {_ALL_CTES},
closed AS (SELECT StreetName, count(DISTINCT ClosureDate) AS d, min(ClosureDate) AS f, max(ClosureDate) AS l
           FROM street_days GROUP BY StreetName),
paid AS (SELECT StreetName, count(DISTINCT BusinessId) AS n, sum(TotalCompensation) AS t
         FROM business_totals GROUP BY StreetName)
SELECT c.StreetName, CAST(c.d AS BIGINT) AS ClosedDays, c.d / 365.0 AS ShareOfYear, c.f AS FirstDay,
       c.l AS LastDay, CAST(coalesce(p.n, 0) AS BIGINT) AS AffectedBusinesses,
       coalesce(p.t, 0.0) AS TotalCompensation
FROM closed c LEFT JOIN paid p ON c.StreetName = p.StreetName
WHERE c.d >= 0.5 * 365"""


# ---------------------------------------------------------------- claims

_HISTORY_CTE = r"""
states AS (
  SELECT * EXCLUDE (page_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY BusinessId, ImportDate ORDER BY ObjectId DESC NULLS LAST) AS rn
    FROM data_records)
  WHERE rn = 1
),
history AS (
  SELECT BusinessId, ImportDate AS ValidFrom,
         lead(ImportDate) OVER (PARTITION BY BusinessId ORDER BY ImportDate NULLS FIRST) AS ValidTo,
         * EXCLUDE (BusinessId, ImportDate)
  FROM states
)"""

BUSINESS_REGISTER_HISTORY_SQL = f"WITH {_CLEAN_BUSINESSES_CTE}, {_HISTORY_CTE}\nSELECT * FROM history"

COMPENSATION_BY_REGISTER_HISTORY_SQL = f"""WITH {_ALL_CTES}, {_HISTORY_CTE},
days AS (SELECT DISTINCT ClosureDate AS d FROM street_days),
on_day AS (
  SELECT BusinessId, StreetName, Area, d FROM (
    SELECT h.*, d, row_number() OVER (PARTITION BY BusinessId, d ORDER BY
             (ValidFrom IS NULL OR CAST(ValidFrom AS DATE) <= d) DESC,
             CASE WHEN CAST(ValidFrom AS DATE) <= d THEN ValidFrom END DESC NULLS LAST,
             ValidFrom ASC NULLS FIRST) AS rn
    FROM history h, days)
  WHERE rn = 1
)
SELECT b.BusinessId, b.StreetName, CAST(count(*) AS BIGINT) AS CompensatedDays,
       sum(least(b.Area * 100.0, 10000.0)) AS TotalCompensation
FROM on_day b JOIN (SELECT DISTINCT StreetName, ClosureDate FROM street_days) s
  ON b.StreetName = s.StreetName AND b.d = s.ClosureDate
GROUP BY b.BusinessId, b.StreetName"""

COMPENSATION_BY_PERMIT_SQL = f"""WITH {_ALL_CTES},
permit_days AS (
  SELECT StreetClosureId, StreetName,
         CAST(unnest(generate_series(CAST(least(d1, d2) AS TIMESTAMP), CAST(greatest(d1, d2) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM kept),
costs AS (SELECT StreetName, sum(least(Area * 100.0, 10000.0)) AS cost FROM clean_businesses GROUP BY StreetName),
shared AS (
  SELECT StreetClosureId, StreetName, cost, count(*) OVER (PARTITION BY StreetName, d) AS permits
  FROM permit_days JOIN costs USING (StreetName))
SELECT StreetClosureId, CAST(count(DISTINCT StreetName) AS BIGINT) AS Streets, CAST(count(*) AS BIGINT) AS StreetDays,
       sum(cost / permits) AS SharedCost, sum(CASE WHEN permits = 1 THEN cost ELSE 0.0 END) AS SoleCost
FROM shared GROUP BY StreetClosureId"""

_SETTLED_SQL = BUSINESS_COMPENSATION_SQL.replace(
    "FROM closure_records", "FROM closure_records WHERE ingested_at < TIMESTAMP '2024-01-01 00:00:00'", 1)

COMPENSATION_CORRECTIONS_SQL = f"""WITH settled AS ({_SETTLED_SQL}), present AS ({BUSINESS_COMPENSATION_SQL}),
both_runs AS (
  SELECT coalesce(c.BusinessId, s.BusinessId) AS BusinessId, coalesce(c.StreetName, s.StreetName) AS StreetName,
         coalesce(s.CompensatedDays, 0) AS SettledDays, coalesce(c.CompensatedDays, 0) AS CurrentDays,
         coalesce(s.TotalCompensation, 0.0) AS SettledAmount, coalesce(c.TotalCompensation, 0.0) AS CurrentAmount
  FROM settled s FULL JOIN present c ON s.BusinessId IS NOT DISTINCT FROM c.BusinessId)
SELECT *, CurrentAmount - SettledAmount AS Correction FROM both_runs WHERE SettledDays <> CurrentDays"""

COMPENSATION_MISSED_BY_SPELLING_SQL = f"""WITH {_ALL_CTES},
owed AS (
  SELECT lower(regexp_replace(StreetName, {_OUTER_WS}, '', 'g')) AS form, count(DISTINCT ClosureDate) AS days
  FROM street_days GROUP BY form),
firms AS (
  SELECT b.BusinessId, b.StreetName, least(b.Area * 100.0, 10000.0) AS amount, coalesce(t.days, 0) AS PaidDays,
         lower(regexp_replace(b.StreetName, {_OUTER_WS}, '', 'g')) AS form
  FROM clean_businesses b LEFT JOIN street_counts t ON b.StreetName = t.StreetName)
SELECT BusinessId, StreetName, PaidDays, days AS OwedDays, (days - PaidDays) * amount AS MissedAmount
FROM firms JOIN owed USING (form) WHERE form <> '' AND days > PaidDays"""

UNPAID_CORNER_BUSINESSES_SQL = f"""WITH {_ALL_CTES},
placed AS (
  SELECT b.BusinessId, b.StreetName, b.XCoordinate AS x, b.YCoordinate AS y, s.days IS NOT NULL AS paid
  FROM clean_businesses b LEFT JOIN street_counts s ON b.StreetName = s.StreetName
  WHERE NOT isnan(b.XCoordinate) AND NOT isnan(b.YCoordinate)),
pairs AS (
  SELECT u.BusinessId, u.StreetName, sqrt((u.x - p.x) * (u.x - p.x) + (u.y - p.y) * (u.y - p.y)) AS metres
  FROM placed u JOIN placed p ON NOT u.paid AND p.paid AND p.x BETWEEN u.x - 51 AND u.x + 51 AND p.y BETWEEN u.y - 51 AND u.y + 51)
SELECT BusinessId, StreetName, CAST(count(*) AS BIGINT) AS PaidNeighbours, min(metres) AS NearestMetres
FROM pairs WHERE metres <= 50 GROUP BY BusinessId, StreetName"""


# ---------------------------------------------------------------- settlement

_PERMIT_DAYS_CTE = r"""
permit_days AS (
  SELECT StreetClosureId, StreetName,
         CAST(unnest(generate_series(CAST(least(d1, d2) AS TIMESTAMP), CAST(greatest(d1, d2) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM kept)"""

# Closed days of a street less their rank are equal within a run of consecutive days.
COMPENSATION_STATEMENTS_SQL = f"""WITH {_ALL_CTES}, {_PERMIT_DAYS_CTE},
closed AS (SELECT StreetName, d, d - CAST(row_number() OVER (PARTITION BY StreetName ORDER BY d) AS INTEGER) AS run
           FROM (SELECT DISTINCT StreetName, d FROM permit_days)),
periods AS (
  SELECT StreetName, min(c.d) AS FirstDay, max(c.d) AS LastDay, count(DISTINCT c.d) AS days,
         count(DISTINCT coalesce(CAST(StreetClosureId AS VARCHAR), 'none')) AS Permits
  FROM closed c JOIN permit_days p USING (StreetName, d) GROUP BY StreetName, run)
SELECT BusinessId, StreetName, FirstDay, LastDay, days AS Days, days * least(Area * 100.0, 10000.0) AS Amount, Permits
FROM clean_businesses JOIN periods USING (StreetName)"""


def _known_by(month: str) -> str:
    """Days and amount of each month of 2023 from the records landed by the end of ``month``."""
    ctes = _ALL_CTES.replace("FROM closure_records", f"FROM closure_records WHERE date_trunc('month', ingested_at) <= {month}", 1)
    return f"""WITH {ctes}
SELECT CAST(date_trunc('month', ClosureDate) AS DATE) AS Month, count(*) AS BusinessDays, sum(DailyCompensation) AS Amount
FROM daily GROUP BY ALL"""


def compensation_development_sql(months: list[str]) -> str:
    """The whole calculation once for each of the landing ``months`` (first days, as ISO dates)."""
    return "\nUNION ALL\n".join(
        f"SELECT DATE '{m}' AS KnownBy, * FROM ({_known_by(f"DATE '{m}'")})" for m in months)


CLOSURE_SHIFT_SAVINGS_SQL = f"""WITH {_ALL_CTES}, {_PERMIT_DAYS_CTE},
rates AS (SELECT StreetName, sum(least(Area * 100.0, 10000.0)) AS rate FROM clean_businesses GROUP BY StreetName),
bounds AS (SELECT StreetClosureId, min(d) AS lo, max(d) AS hi FROM permit_days WHERE StreetClosureId IS NOT NULL GROUP BY ALL),
shifts AS (
  SELECT StreetClosureId, k FROM bounds, (SELECT CAST(unnest(generate_series(-30, 30)) AS INTEGER) AS k)
  WHERE k = 0 OR (lo > DATE '2023-01-01' AND hi < DATE '2023-12-31' AND lo + k >= DATE '2023-01-01' AND hi + k <= DATE '2023-12-31')),
covering AS (SELECT StreetName, d, count(*) AS permits FROM permit_days GROUP BY ALL),
costs AS (
  SELECT p.StreetClosureId, k, sum(CASE WHEN coalesce(c.permits, 0) = (o.d IS NOT NULL)::INTEGER THEN coalesce(rate, 0) ELSE 0 END) AS cost
  FROM permit_days p JOIN shifts USING (StreetClosureId)
  LEFT JOIN covering c ON c.StreetName = p.StreetName AND c.d = p.d + k
  LEFT JOIN permit_days o ON o.StreetClosureId = p.StreetClosureId AND o.StreetName = p.StreetName AND o.d = p.d + k
  LEFT JOIN rates r ON r.StreetName = p.StreetName GROUP BY ALL),
lowest AS (SELECT *, min(cost) OVER (PARTITION BY StreetClosureId) AS low FROM costs),
chosen AS (SELECT *, row_number() OVER (PARTITION BY StreetClosureId ORDER BY abs(k), k) AS rn FROM lowest WHERE cost < low + 0.01)
SELECT StreetClosureId, k AS ShiftDays, n.cost AS CostNow, c.cost AS CostMoved, n.cost - c.cost AS Saving
FROM chosen c JOIN (SELECT StreetClosureId, cost FROM costs WHERE k = 0) n USING (StreetClosureId) WHERE rn = 1 AND k <> 0"""
