"""Independent statements of what the report jobs return, as DuckDB SQL.

Each constant is a query over the input tables registered as views under
their own names (subscriber_rows, landing_files, extract_lines). The tests
run them in DuckDB and compare with the Spark jobs; they are a second
reading of the rules, not the implementation.
"""

from __future__ import annotations

from churnlake.schema import ADDON_COLUMNS, CATEGORY_COLUMNS, RAW_COLUMNS, SUBSCRIBER_COLUMNS, TRIMMED_COLUMNS

_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"


def _parsed_select() -> str:
    cols = []
    for c in RAW_COLUMNS:
        if c in TRIMMED_COLUMNS:
            cols.append(f"trim({c}, ' ') AS {c}")
        elif c == "TotalCharges":
            cols.append(
                "CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '" + _DECIMAL + "') "
                "THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) "
                "WHEN lower(trim(TotalCharges, ' ')) = 'nan' THEN CAST('NaN' AS DOUBLE) END AS TotalCharges"
            )
        else:
            cols.append(c)
    return ", ".join(cols)


_SILVER_ORDER = "snapshot_at DESC NULLS LAST, loaded_at DESC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in RAW_COLUMNS + ["IsSenior"]
)

def cleaned_cte(source: str = "subscriber_rows") -> str:
    """Rows of ``source`` after the silver row rules, duplicates kept."""
    return CLEANED_CTE.replace("FROM subscriber_rows),", f"FROM {source}),", 1)


# Rows after the silver row rules (trim, parse, drop incomplete, drop negative tenure), duplicates kept.
CLEANED_CTE = f"""
parsed AS (SELECT {_parsed_select()} FROM subscriber_rows),
cleaned AS (
  SELECT *, coalesce(SeniorCitizen = 1, false) AS IsSenior FROM parsed
  WHERE customerID IS NOT NULL AND tenure IS NOT NULL
    AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
    AND TotalCharges IS NOT NULL AND NOT isnan(TotalCharges)
    AND tenure >= 0
)"""

# Silver: one survivor per customerID.
SILVER_CTE = CLEANED_CTE + f""",
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY {_SILVER_ORDER}) AS rn FROM cleaned
  ) WHERE rn = 1
)"""

SILVER_CLEAN = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

_LABEL = "CASE lower(trim(Churn, ' ')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END"


def _churn_rates(group: str, alias: str) -> str:
    return (
        "WITH " + SILVER_CTE + f"""
SELECT {group} AS {alias}, count(*) AS subscribers, count({_LABEL}) AS labelled,
       count_if({_LABEL} = 1) AS churned,
       CASE WHEN count({_LABEL}) > 0 THEN count_if({_LABEL} = 1)::DOUBLE / count({_LABEL}) END AS churn_rate
FROM silver GROUP BY 1"""
    )


_BAND = (
    "CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-12' WHEN tenure BETWEEN 13 AND 24 THEN '13-24' "
    "WHEN tenure BETWEEN 25 AND 48 THEN '25-48' WHEN tenure BETWEEN 49 AND 72 THEN '49-72' "
    "WHEN tenure >= 73 THEN '73+' END"
)

CHURN_RATE_BY_CONTRACT = _churn_rates("Contract", "Contract")
CHURN_BY_INTERNET_SERVICE = _churn_rates("InternetService", "InternetService")
CHURN_RATE_BY_TENURE_BAND = _churn_rates(_BAND, "tenure_band")
SERVICE_BUNDLE_CHURN = _churn_rates(
    "CAST(" + " + ".join(f"(CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END)" for c in ADDON_COLUMNS) + " AS INTEGER)",
    "addons",
)

REVENUE_BY_PAYMENT_METHOD = "WITH " + SILVER_CTE + """
SELECT PaymentMethod, count(*) AS subscribers, sum(MonthlyCharges) AS monthly_revenue,
       avg(MonthlyCharges) AS avg_monthly, sum(TotalCharges) AS total_billed
FROM silver GROUP BY 1"""

REVENUE_AT_RISK_BY_CONTRACT = "WITH " + SILVER_CTE + f"""
SELECT Contract, count_if({_LABEL} = 1) AS churned,
       coalesce(sum(CASE WHEN {_LABEL} = 1 THEN MonthlyCharges END), 0.0) AS revenue_at_risk,
       CASE WHEN sum(MonthlyCharges) <> 0
            THEN coalesce(sum(CASE WHEN {_LABEL} = 1 THEN MonthlyCharges END), 0.0) / sum(MonthlyCharges) END AS share
FROM silver GROUP BY 1"""

TENURE_CHARGE_PROFILE = "WITH " + SILVER_CTE + f"""
SELECT InternetService, {_BAND} AS tenure_band, count(*) AS subscribers, avg(MonthlyCharges) AS avg_monthly,
       avg(TotalCharges) AS avg_total, max(TotalCharges) AS max_total
FROM silver GROUP BY 1, 2"""

CHARGE_CONSISTENCY_AUDIT = "WITH " + SILVER_CTE + """
SELECT customerID, tenure, MonthlyCharges, TotalCharges, tenure * MonthlyCharges AS expected,
       TotalCharges / (tenure * MonthlyCharges) AS ratio
FROM silver
WHERE tenure > 0 AND tenure * MonthlyCharges <> 0
  AND abs(TotalCharges - tenure * MonthlyCharges) > 0.1 * abs(tenure * MonthlyCharges)"""

AUDIT_NEGATIVE_CHARGES = "WITH " + SILVER_CTE + "\nSELECT * FROM silver WHERE MonthlyCharges < 0 OR TotalCharges < 0"

DIM_CUSTOMER = "WITH " + SILVER_CTE + """
SELECT customerID, gender, SeniorCitizen, IsSenior, Partner, Dependents, PhoneService, MultipleLines FROM silver"""

DIM_CONTRACT = "WITH " + SILVER_CTE + "\nSELECT Contract, min(PaperlessBilling) AS PaperlessBilling FROM silver GROUP BY 1"

_ADDONS = ", ".join(ADDON_COLUMNS)
DIM_SERVICES = "WITH " + SILVER_CTE + f"""
SELECT InternetService, {_ADDONS} FROM (
  SELECT InternetService, {_ADDONS}, row_number() OVER (
    PARTITION BY InternetService ORDER BY {", ".join(c + " ASC NULLS LAST" for c in ADDON_COLUMNS)}) AS rn
  FROM silver) WHERE rn = 1"""

DIM_PAYMENT = "WITH " + SILVER_CTE + "\nSELECT DISTINCT PaymentMethod FROM silver"
DIM_CONTRACT_COMBOS = "WITH " + SILVER_CTE + "\nSELECT DISTINCT Contract, PaperlessBilling FROM silver"
DIM_SERVICES_COMBOS = "WITH " + SILVER_CTE + f"\nSELECT DISTINCT InternetService, {_ADDONS} FROM silver"

_FACT = "customerID, Contract, InternetService, PaymentMethod, tenure, MonthlyCharges, TotalCharges"
FACT_PROJECTION = "WITH " + SILVER_CTE + f"\nSELECT {_FACT} FROM silver"

_DIMS = """,
dc AS (SELECT DISTINCT customerID AS k FROM silver),
dk AS (SELECT DISTINCT Contract AS k FROM silver),
ds AS (SELECT DISTINCT InternetService AS k FROM silver),
dp AS (SELECT DISTINCT PaymentMethod AS k FROM silver)"""

FACT_VALIDATED = "WITH " + SILVER_CTE + _DIMS + f"""
SELECT {_FACT} FROM silver
WHERE customerID IN (SELECT k FROM dc) AND Contract IN (SELECT k FROM dk)
  AND InternetService IN (SELECT k FROM ds) AND PaymentMethod IN (SELECT k FROM dp)"""

FK_RECONCILIATION = "WITH " + SILVER_CTE + _DIMS + """,
flags AS (
  SELECT customerID NOT IN (SELECT k FROM dc WHERE k IS NOT NULL) OR customerID IS NULL AS oc,
         Contract NOT IN (SELECT k FROM dk WHERE k IS NOT NULL) OR Contract IS NULL AS ok,
         InternetService NOT IN (SELECT k FROM ds WHERE k IS NOT NULL) OR InternetService IS NULL AS os,
         PaymentMethod NOT IN (SELECT k FROM dp WHERE k IS NOT NULL) OR PaymentMethod IS NULL AS op
  FROM silver)
SELECT count(*) AS fact_rows, count_if(NOT (oc OR ok OR os OR op)) AS valid_rows,
       count_if(oc) AS orphan_customer, count_if(ok) AS orphan_contract,
       count_if(os) AS orphan_services, count_if(op) AS orphan_payment
FROM flags"""

FACT_WITH_DIMENSIONS = "WITH " + SILVER_CTE + f""",
dim_contract AS (SELECT Contract, min(PaperlessBilling) AS PaperlessBilling FROM silver GROUP BY 1),
dim_services AS (
  SELECT InternetService, {_ADDONS} FROM (
    SELECT InternetService, {_ADDONS}, row_number() OVER (
      PARTITION BY InternetService ORDER BY {", ".join(c + " ASC NULLS LAST" for c in ADDON_COLUMNS)}) AS rn
    FROM silver) WHERE rn = 1)
SELECT s.customerID, s.gender, s.SeniorCitizen, s.IsSenior, s.Partner, s.Dependents, s.PhoneService,
       s.MultipleLines, s.Contract, c.PaperlessBilling, s.InternetService,
       {", ".join("v." + a for a in ADDON_COLUMNS)}, s.PaymentMethod, s.tenure, s.MonthlyCharges, s.TotalCharges
FROM silver s JOIN dim_contract c ON s.Contract = c.Contract
JOIN dim_services v ON s.InternetService = v.InternetService
WHERE s.PaymentMethod IS NOT NULL"""

CHECK_UNIQUE_KEY = """
SELECT count(*) AS total_rows,
       count(DISTINCT trim(customerID, ' ')) + max(CASE WHEN customerID IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       count(*) - count(DISTINCT trim(customerID, ' ')) - max(CASE WHEN customerID IS NULL THEN 1 ELSE 0 END) AS duplicate_rows
FROM subscriber_rows"""

DISTINCT_COUNT = """
SELECT count(DISTINCT customerID) + max(CASE WHEN customerID IS NULL THEN 1 ELSE 0 END) AS distinct_ids
FROM subscriber_rows"""

GROUP_COUNT = "SELECT Contract, count(*) AS rows FROM subscriber_rows GROUP BY 1"

AUDIT_DOMAIN = """
SELECT SeniorCitizen AS value, count(*) AS rows, coalesce(SeniorCitizen IN (0, 1), false) AS in_domain
FROM subscriber_rows GROUP BY 1"""

AUDIT_NEGATIVE_TENURE = "SELECT * FROM subscriber_rows WHERE tenure < 0"

CHECK_NULLS = "SELECT column_name, nulls, nulls = 0 AS passed FROM (UNPIVOT (SELECT " + ", ".join(
    f"count_if({c} IS NULL) AS {c}" for c in RAW_COLUMNS
) + " FROM subscriber_rows) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"

ID_HYGIENE_AUDIT = r"""
WITH classes(class) AS (VALUES ('null'), ('blank'), ('too_long'), ('control_char'), ('outer_spaces'),
                               ('lower_case'), ('bad_format'), ('ok')),
c AS (
  SELECT customerID, CASE
    WHEN customerID IS NULL THEN 'null'
    WHEN trim(customerID, ' ') = '' THEN 'blank'
    WHEN length(customerID) > 20 THEN 'too_long'
    WHEN regexp_matches(customerID, '[\x00-\x1F\x7F-\x9F]') THEN 'control_char'
    WHEN trim(customerID, ' ') <> customerID THEN 'outer_spaces'
    WHEN regexp_matches(customerID, '\p{Ll}') THEN 'lower_case'
    WHEN NOT regexp_full_match(customerID, '[0-9]{4}-[A-Z]{5}') THEN 'bad_format'
    ELSE 'ok' END AS class
  FROM subscriber_rows)
SELECT classes.class, count(c.class) AS rows,
       count(DISTINCT c.customerID) + max(CASE WHEN c.class = 'null' THEN 1 ELSE 0 END) AS distinct_ids
FROM classes LEFT JOIN c ON c.class = classes.class GROUP BY 1"""

TOTAL_CHARGES_PARSE_AUDIT = r"""
WITH classes(class) AS (VALUES ('null'), ('blank'), ('number'), ('nan'), ('grouped'), ('other')),
c AS (
  SELECT TotalCharges, CASE
    WHEN TotalCharges IS NULL THEN 'null'
    WHEN trim(TotalCharges, ' ') = '' THEN 'blank'
    WHEN regexp_full_match(trim(TotalCharges, ' '), '-?[0-9]+(\.[0-9]+)?') THEN 'number'
    WHEN lower(trim(TotalCharges, ' ')) = 'nan' THEN 'nan'
    WHEN regexp_full_match(trim(TotalCharges, ' '), '-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN 'grouped'
    ELSE 'other' END AS class
  FROM subscriber_rows)
SELECT classes.class, count(c.class) AS rows,
       count(DISTINCT c.TotalCharges) + max(CASE WHEN c.class = 'null' THEN 1 ELSE 0 END) AS distinct_values
FROM classes LEFT JOIN c ON c.class = classes.class GROUP BY 1"""


def _category_audit() -> str:
    from churnlake.schema import ALLOWED_VALUES, CATEGORY_COLUMNS

    parts = []
    for c in CATEGORY_COLUMNS + ["Churn"]:
        allowed = ", ".join("'" + v + "'" for v in ALLOWED_VALUES[c])
        parts.append(
            f"SELECT '{c}' AS column_name, trim({c}, ' ') AS value FROM subscriber_rows "
            f"WHERE {c} IS NULL OR trim({c}, ' ') NOT IN ({allowed})"
        )
    return "SELECT column_name, value, count(*) AS rows FROM (" + "\nUNION ALL\n".join(parts) + ") GROUP BY 1, 2"


CATEGORY_DOMAIN_AUDIT = _category_audit()

BRONZE_HOT_KEYS = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customerID) AS INTEGER) AS rank, customerID, rows,
       rows::DOUBLE / (SELECT count(*) FROM subscriber_rows) AS share
FROM (SELECT customerID, count(*) AS rows FROM subscriber_rows WHERE customerID IS NOT NULL GROUP BY 1)
ORDER BY rows DESC, customerID LIMIT 10"""

REPEATED_ROW_AUDIT = """
SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM subscriber_rows GROUP BY ALL) GROUP BY 1"""

CLEANING_RECONCILIATION = "WITH " + CLEANED_CTE + """,
miss AS (SELECT count(*) AS m FROM parsed WHERE customerID IS NULL OR tenure IS NULL OR MonthlyCharges IS NULL
         OR isnan(MonthlyCharges) OR TotalCharges IS NULL OR isnan(TotalCharges)),
neg AS (SELECT count(*) AS t FROM parsed WHERE NOT (customerID IS NULL OR tenure IS NULL OR MonthlyCharges IS NULL
         OR isnan(MonthlyCharges) OR TotalCharges IS NULL OR isnan(TotalCharges)) AND tenure < 0),
after AS (SELECT count(DISTINCT customerID) AS a FROM cleaned)
SELECT (SELECT count(*) FROM parsed) AS rows_before, m AS dropped_missing, t AS dropped_tenure,
       (SELECT count(*) FROM parsed) - m - t - a AS dropped_duplicates, a AS rows_after
FROM miss, neg, after"""

QUALITY_GATE_REPORT = "WITH " + SILVER_CTE + """,
r AS (SELECT count(*) AS n FROM subscriber_rows),
s AS (SELECT count(*) AS n, count_if(customerID IS NULL) AS c, count_if(tenure IS NULL) AS t,
             count_if(MonthlyCharges IS NULL) AS m, count_if(TotalCharges IS NULL) AS tc FROM silver)
SELECT 'raw' AS layer, 'non_empty' AS rule, n AS measure, n > 0 AS passed FROM r
UNION ALL SELECT 'raw', 'all', CASE WHEN n > 0 THEN 0 ELSE 1 END, n > 0 FROM r
UNION ALL SELECT 'silver', 'non_empty', n, n > 0 FROM s
UNION ALL SELECT 'silver', 'not_null:customerID', c, c = 0 FROM s
UNION ALL SELECT 'silver', 'not_null:tenure', t, t = 0 FROM s
UNION ALL SELECT 'silver', 'not_null:MonthlyCharges', m, m = 0 FROM s
UNION ALL SELECT 'silver', 'not_null:TotalCharges', tc, tc = 0 FROM s
UNION ALL SELECT 'silver', 'all', (n = 0)::INT + (c > 0)::INT + (t > 0)::INT + (m > 0)::INT + (tc > 0)::INT,
                 n > 0 AND c = 0 AND t = 0 AND m = 0 AND tc = 0 FROM s"""

SNAPSHOT_CHURN_TREND = "WITH " + CLEANED_CTE + f""",
m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID, date_trunc('month', snapshot_at) ORDER BY {_SILVER_ORDER}) AS rn
    FROM cleaned) WHERE rn = 1)
SELECT CAST(date_trunc('month', snapshot_at) AS DATE) AS month, count(DISTINCT customerID) AS subscribers,
       count({_LABEL}) AS labelled, count_if({_LABEL} = 1) AS churned,
       CASE WHEN count({_LABEL}) > 0 THEN count_if({_LABEL} = 1)::DOUBLE / count({_LABEL}) END AS churn_rate,
       avg(MonthlyCharges) AS avg_monthly
FROM m GROUP BY 1"""

SUBSCRIBERS_BY_SOURCE = """
SELECT f.source_system, CAST(date_trunc('month', r.snapshot_at) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT r.file_id) AS files, count(DISTINCT trim(r.customerID, ' ')) AS subscribers
FROM subscriber_rows r LEFT JOIN landing_files f ON r.file_id = f.file_id GROUP BY 1, 2"""

LANDING_FILE_STATUS = """
WITH ids AS (SELECT file_id FROM landing_files UNION SELECT file_id FROM extract_lines),
r AS (SELECT file_id, count(*) AS n FROM subscriber_rows GROUP BY 1),
l AS (SELECT file_id, count_if(line_no > 1) AS n FROM extract_lines GROUP BY 1)
SELECT ids.file_id, f.source_system, f.file_id IS NOT NULL AS listed, coalesce(r.n, 0) AS raw_rows,
       coalesce(l.n, 0) AS data_lines,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'loaded' WHEN l.file_id IS NOT NULL THEN 'pending' ELSE 'missing' END AS status
FROM ids LEFT JOIN landing_files f USING (file_id) LEFT JOIN r USING (file_id) LEFT JOIN l USING (file_id)"""

DUPLICATE_FILE_DETECTION = """
WITH ranked AS (
  SELECT *, first_value(file_id) OVER w AS original_file_id, first_value(received_at) OVER w AS orig_received
  FROM landing_files WINDOW w AS (PARTITION BY checksum ORDER BY received_at, file_id))
SELECT file_id, original_file_id, checksum,
       date_diff('microsecond', orig_received, received_at) / 3600e6 AS delay_hours
FROM ranked WHERE file_id <> original_file_id"""

LATE_FILE_REPORT = """
SELECT source_system, count(*) AS files,
       count_if(date_diff('microsecond', snapshot_at, received_at) / 3600e6 > 48) AS late_files,
       max(date_diff('microsecond', snapshot_at, received_at) / 3600e6) AS max_delay_hours,
       count_if(EXISTS (SELECT 1 FROM landing_files g WHERE g.source_system = f.source_system
                        AND g.received_at < f.received_at AND g.snapshot_at > f.snapshot_at)) AS out_of_order
FROM landing_files f GROUP BY 1"""

_EXPECTED_LIST = "[" + ", ".join("'" + c + "'" for c in SUBSCRIBER_COLUMNS) + "]"

HEADER_SCHEMA_DRIFT = f"""
WITH h AS (
  SELECT file_id, list_transform(string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', ''), ','),
                                 lambda x: replace(x, '"', '')) AS names
  FROM extract_lines WHERE line_no = 1),
e AS (SELECT {_EXPECTED_LIST} AS expected)
SELECT h.file_id, f.source_system, array_to_string(names, ',') AS header,
       array_to_string(list_filter(expected, lambda x: NOT list_contains(names, x)), ',') AS missing,
       array_to_string(list_filter(names, lambda x: NOT list_contains(expected, x)), ',') AS extra,
       list_filter(names, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda x: list_contains(names, x)) AS reordered
FROM h CROSS JOIN e LEFT JOIN landing_files f ON f.file_id = h.file_id"""

# Gold under the drop policy keeps exactly the silver rows whose four keys are all present.
GOLD_STAR_DROP_POLICY = FACT_VALIDATED

REPUBLISH_SCHEMA_CHANGE = "WITH " + SILVER_CTE + "\nSELECT *, CAST(NULL AS VARCHAR) AS review_note FROM silver"

GOLD_KEY_METADATA = """
SELECT * FROM (VALUES
  ('dim_customer', 'primary_key', 'customerID'),
  ('dim_contract', 'primary_key', 'Contract'),
  ('dim_services', 'primary_key', 'InternetService'),
  ('dim_payment', 'primary_key', 'PaymentMethod'),
  ('fact_churn', 'fk_customer', 'dim_customer.customerID'),
  ('fact_churn', 'fk_contract', 'dim_contract.Contract'),
  ('fact_churn', 'fk_services', 'dim_services.InternetService'),
  ('fact_churn', 'fk_payment', 'dim_payment.PaymentMethod')
) AS t(table_name, property, value)"""

_PLAN = ", ".join(["Contract", "PaperlessBilling", "PaymentMethod", "InternetService"] + ADDON_COLUMNS)

# One survivor per (customerID, snapshot_at) of the cleaned rows.
SNAPSHOTS_CTE = CLEANED_CTE + f""",
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID, snapshot_at ORDER BY {_SILVER_ORDER}) AS rn FROM cleaned
  ) WHERE rn = 1
)"""

SUBSCRIBER_HISTORY = "WITH " + SNAPSHOTS_CTE + f""",
p AS (
  SELECT *, lag(struct_pack({_PLAN})) OVER (PARTITION BY customerID ORDER BY snapshot_at) AS prev FROM snap),
s AS (
  SELECT * FROM p WHERE prev IS NULL OR """ + " OR ".join(
    f"prev.{c} IS DISTINCT FROM {c}" for c in ["Contract", "PaperlessBilling", "PaymentMethod", "InternetService"] + ADDON_COLUMNS
) + f""")
SELECT customerID, CAST(row_number() OVER w AS INTEGER) AS version, snapshot_at AS valid_from,
       lead(snapshot_at) OVER w AS valid_to, lead(snapshot_at) OVER w IS NULL AS is_current, {_PLAN}
FROM s WINDOW w AS (PARTITION BY customerID ORDER BY snapshot_at)"""

CONTRACT_MIGRATION = "WITH " + SNAPSHOTS_CTE + """,
p AS (
  SELECT customerID, Contract, lag(Contract) OVER w AS prev_c, row_number() OVER w AS rn
  FROM snap WINDOW w AS (PARTITION BY customerID ORDER BY snapshot_at))
SELECT prev_c AS from_contract, Contract AS to_contract, count(*) AS transitions, count(DISTINCT customerID) AS subscribers
FROM p WHERE rn > 1 AND prev_c IS DISTINCT FROM Contract GROUP BY 1, 2"""


CHURN_FEATURE_HISTORY = "WITH " + SNAPSHOTS_CTE + f""",
stepped AS (
  SELECT *, lag(snapshot_at) OVER w AS before_at, lag(MonthlyCharges) OVER w AS before_charge,
         row_number() OVER w AS nth, lag(Contract) OVER w AS before_contract
  FROM snap WINDOW w AS (PARTITION BY customerID ORDER BY snapshot_at)
)
SELECT customerID, snapshot_at, tenure, Contract, MonthlyCharges, nth - 1 AS earlier_snapshots,
       (epoch_us(snapshot_at) - epoch_us(before_at)) / 86400000000.0 AS days_since_previous,
       MonthlyCharges - before_charge AS charge_change,
       CAST(sum(CASE WHEN nth > 1 AND Contract IS DISTINCT FROM before_contract THEN 1 ELSE 0 END)
            OVER (PARTITION BY customerID ORDER BY snapshot_at) AS BIGINT) AS contract_changes,
       {_LABEL} AS label
FROM stepped"""

CHURN_SURVIVAL_CURVE = "WITH " + SILVER_CTE + f""",
labelled AS (SELECT Contract, tenure, {_LABEL} AS label FROM silver WHERE {_LABEL} IS NOT NULL),
months AS (
  SELECT m.Contract, m.tenure,
         (SELECT count(*) FROM labelled l WHERE l.Contract IS NOT DISTINCT FROM m.Contract AND l.tenure >= m.tenure) AS at_risk,
         (SELECT count(*) FROM labelled l WHERE l.Contract IS NOT DISTINCT FROM m.Contract AND l.tenure = m.tenure AND label = 1) AS churned
  FROM (SELECT DISTINCT Contract, tenure FROM labelled) m
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS survival FROM months"""


def _listing() -> str:
    from churnlake.plans.gold import GOLD_SCHEMAS
    from churnlake.plans.silver import SILVER_SCHEMA
    from churnlake.schema import BRONZE_SCHEMA

    tables = [("bronze", "subscriber_rows", BRONZE_SCHEMA), ("silver", "subscribers", SILVER_SCHEMA)]
    tables += [("gold", name, schema) for name, schema in GOLD_SCHEMAS.items()]
    rows = [
        f"('{db}', '{table}', {pos}, '{f.name}', '{f.dataType.simpleString()}')"
        for db, table, schema in tables
        for pos, f in enumerate(schema.fields, start=1)
    ]
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS t(database, table_name, position, column_name, data_type)"


# The catalog after a refresh: the declared columns of the seven layer tables, in order.
PUBLISHED_LISTING = _listing()

SILVER_STATE_AGE = _churn_rates(
    "CASE WHEN d BETWEEN 0 AND 30 THEN '0-30' WHEN d BETWEEN 31 AND 90 THEN '31-90' "
    "WHEN d BETWEEN 91 AND 180 THEN '91-180' WHEN d BETWEEN 181 AND 365 THEN '181-365' WHEN d >= 366 THEN '366+' END",
    "age_band",
).replace(
    "FROM silver GROUP BY 1",
    "FROM (SELECT *, date_diff('day', CAST(snapshot_at AS DATE), (SELECT CAST(max(snapshot_at) AS DATE) FROM silver)) AS d "
    "FROM silver) GROUP BY 1",
)

# Gates of gold under the fail policy, in order, stopping after the first that fails.
GOLD_STAR = "WITH " + SILVER_CTE + """,
g AS (
  SELECT 1 AS ord, 'dim_customer' AS gate, 'dim_customer' AS table_name, count(*) AS rows,
         count_if(customerID IS NULL) AS null_keys FROM silver
  UNION ALL SELECT 2, 'dim_contract', 'dim_contract', count(DISTINCT Contract) + max(CASE WHEN Contract IS NULL THEN 1 ELSE 0 END), 0 FROM silver
  UNION ALL SELECT 3, 'dim_services', 'dim_services', count(DISTINCT InternetService) + max(CASE WHEN InternetService IS NULL THEN 1 ELSE 0 END), 0 FROM silver
  UNION ALL SELECT 4, 'dim_payment', 'dim_payment', count(DISTINCT PaymentMethod) + max(CASE WHEN PaymentMethod IS NULL THEN 1 ELSE 0 END), 0 FROM silver
  UNION ALL SELECT 5, 'fact_prejoin', 'fact_churn', count(*),
         count_if(customerID IS NULL OR Contract IS NULL OR InternetService IS NULL OR PaymentMethod IS NULL) FROM silver
  UNION ALL SELECT 6, 'fact', 'fact_churn', count(*), 0 FROM silver
         WHERE customerID IS NOT NULL AND Contract IS NOT NULL AND InternetService IS NOT NULL AND PaymentMethod IS NOT NULL
),
p AS (SELECT *, coalesce(rows, 0) > 0 AND null_keys = 0 AS passed FROM g),
first_fail AS (SELECT coalesce(min(ord), 99) AS f FROM p WHERE NOT passed)
SELECT gate, table_name, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(null_keys AS BIGINT) AS null_keys, passed
FROM p, first_fail WHERE ord <= f"""

GOLD_TUPLE_EXPORT = "WITH " + SILVER_CTE + f"""
SELECT 'dim_customer' AS table_name, count(*) AS rows,
       'customerid,gender,seniorcitizen,issenior,partner,dependents,phoneservice,multiplelines' AS columns FROM silver
UNION ALL SELECT 'dim_contract', (SELECT count(*) FROM (SELECT DISTINCT Contract, PaperlessBilling FROM silver)),
       'contract,paperlessbilling'
UNION ALL SELECT 'dim_services', (SELECT count(*) FROM (SELECT DISTINCT InternetService, {_ADDONS} FROM silver)),
       'internetservice,onlinesecurity,onlinebackup,deviceprotection,techsupport,streamingtv,streamingmovies'
UNION ALL SELECT 'dim_payment', (SELECT count(*) FROM (SELECT DISTINCT PaymentMethod FROM silver)), 'paymentmethod'
UNION ALL SELECT 'fact_churn', (SELECT count(*) FROM silver),
       'customerid,contract,internetservice,paymentmethod,tenure,monthlycharges,totalcharges'"""

# Rows loaded per database table equal the rows of the exported directories.
GOLD_SERVING_EXPORT = "SELECT table_name, rows FROM (" + GOLD_TUPLE_EXPORT + ")"

EXTRACT_COLUMNS = SUBSCRIBER_COLUMNS + ["region_code"]
_Q = '"(?:[^"]|"")*"'


def _unquoted(f: str) -> str:
    return (
        f"CASE WHEN {f} IS NULL THEN NULL WHEN starts_with({f}, '\"') AND length({f}) >= 2 "
        f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
    )


def _value(c: str) -> str:
    raw = f"CASE WHEN list_position(names, '{c}') > 0 THEN fields[list_position(names, '{c}')] END"
    return f"nullif({_unquoted(raw)}, '')"


# Every extract line classified and parsed: header, empty, header_copy, accepted or rejected with a reason.
PARSED_LINES_CTE = f"""
cleaned_lines AS (
  SELECT file_id, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM extract_lines),
headers AS (
  SELECT file_id, text AS header,
         list_transform(regexp_extract_all(text || ',', '({_Q}|[^,]*),', 1),
                        lambda f: coalesce(nullif({_unquoted('f')}, ''), '')) AS names
  FROM cleaned_lines WHERE line_no = 1),
split AS (
  SELECT l.file_id, l.line_no, l.line, l.text, h.header, h.names,
         regexp_extract_all(l.text || ',', '({_Q}|[^,]*),', 1) AS fields
  FROM cleaned_lines l LEFT JOIN headers h ON l.file_id = h.file_id),
vals AS (
  SELECT *, {", ".join(f"{_value(c)} AS v_{c}" for c in EXTRACT_COLUMNS)},
         len(list_filter(fields, lambda f: starts_with(f, '"') AND NOT regexp_full_match(f, '{_Q}'))) > 0 AS bad_quote
  FROM split),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_SeniorCitizen, '-?[0-9]+') THEN TRY_CAST(v_SeniorCitizen AS INTEGER) END AS t_SeniorCitizen,
    CASE WHEN regexp_full_match(v_tenure, '-?[0-9]+') THEN TRY_CAST(v_tenure AS INTEGER) END AS t_tenure,
    CASE WHEN regexp_full_match(v_MonthlyCharges, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(v_MonthlyCharges AS DOUBLE)
         WHEN lower(v_MonthlyCharges) = 'nan' THEN CAST('NaN' AS DOUBLE) END AS t_MonthlyCharges
  FROM vals),
classified AS (
  SELECT *,
    CASE WHEN bad_quote THEN 'unclosed_quote'
         WHEN header IS NULL OR len(fields) <> len(names) THEN 'field_count'
         WHEN (v_SeniorCitizen IS NOT NULL AND t_SeniorCitizen IS NULL) OR (v_tenure IS NOT NULL AND t_tenure IS NULL)
              OR (v_MonthlyCharges IS NOT NULL AND t_MonthlyCharges IS NULL) THEN 'bad_number' END AS why,
    CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty' WHEN text = header THEN 'header_copy' END AS kind
  FROM typed),
parsed AS (
  SELECT *, coalesce(kind, CASE WHEN why IS NULL THEN 'accepted' ELSE 'rejected' END) AS status FROM classified)"""

TYPED_OUTPUT = ", ".join(
    f"t_{c} AS {c}" if c in ("SeniorCitizen", "tenure", "MonthlyCharges") else f"v_{c} AS {c}" for c in EXTRACT_COLUMNS
)

EXTRACT_CSV_SCAN = "WITH " + PARSED_LINES_CTE + f"\nSELECT file_id, line_no, {TYPED_OUTPUT} FROM parsed WHERE status = 'accepted'"

MALFORMED_LINE_QUARANTINE = "WITH " + PARSED_LINES_CTE + "\nSELECT file_id, line_no, line, why AS reason FROM parsed WHERE status = 'rejected'"

FILE_ROW_RECONCILIATION = "WITH " + PARSED_LINES_CTE + """,
loaded AS (SELECT file_id, count(*) AS n FROM subscriber_rows GROUP BY 1),
counts AS (SELECT file_id, count_if(status = 'accepted') AS a, count_if(status = 'rejected') AS r FROM parsed GROUP BY 1)
SELECT f.file_id, f.declared_rows, coalesce(loaded.n, 0) AS loaded_rows, coalesce(counts.a, 0) AS accepted_lines,
       coalesce(counts.r, 0) AS rejected_lines,
       f.declared_rows = coalesce(loaded.n, 0) + coalesce(counts.a, 0) AS matched
FROM landing_files f LEFT JOIN loaded USING (file_id) LEFT JOIN counts USING (file_id)"""


# The raw table after loading awaiting files: new rows carry a load time later than every earlier load.
_RAW_COLS = ", ".join(RAW_COLUMNS)
BRONZE_CTE = PARSED_LINES_CTE.replace("\nparsed AS (", "\nparsed_lines AS (") + f""",
pending AS (SELECT DISTINCT file_id FROM extract_lines WHERE file_id NOT IN (SELECT DISTINCT file_id FROM subscriber_rows)),
new_rows AS (
  SELECT {", ".join(SUBSCRIBER_COLUMNS)}, p.file_id, f.snapshot_at, TIMESTAMP '9999-12-31 00:00:00' AS loaded_at
  FROM (SELECT file_id, line_no, {TYPED_OUTPUT} FROM parsed_lines WHERE status = 'accepted') p
  LEFT JOIN landing_files f ON f.file_id = p.file_id
  WHERE p.file_id IN (SELECT file_id FROM pending)),
bronze AS (SELECT {_RAW_COLS} FROM subscriber_rows UNION ALL SELECT {_RAW_COLS} FROM new_rows)"""

# A full refresh under the fail policy: raw, silver, then gold gates up to the first failure.
MEDALLION_REFRESH = "WITH " + BRONZE_CTE + "," + cleaned_cte("bronze") + f""",
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY {_SILVER_ORDER}) AS rn FROM cleaned
  ) WHERE rn = 1),
g AS (""" + GOLD_STAR.split("g AS (", 1)[1].split("SELECT gate, table_name", 1)[0] + """
SELECT stage, table_name, rows, passed FROM (
  SELECT 1 AS ord, 'raw' AS stage, 'bronze.subscriber_rows' AS table_name, (SELECT count(*) FROM bronze) AS rows,
         (SELECT count(*) FROM bronze) > 0 AS passed
  UNION ALL SELECT 2, 'silver', 'silver.subscribers', (SELECT count(*) FROM silver), (SELECT count(*) FROM silver) > 0
  UNION ALL SELECT 2 + ord, 'gold', 'gold.' || table_name, CAST(coalesce(rows, 0) AS BIGINT), passed
  FROM p, first_fail WHERE ord <= f AND (gate <> 'fact_prejoin' OR NOT passed)
) ORDER BY ord"""

EXTRACT_CONTENT_DRIFT = "WITH " + PARSED_LINES_CTE + "," + f"""
columns_of_files AS (
  SELECT file_id, unnest([{", ".join("'" + c + "'" for c in CATEGORY_COLUMNS)}]) AS column_name,
         unnest([{", ".join(f"trim({c}, ' ')" for c in CATEGORY_COLUMNS)}]) AS value
  FROM (SELECT file_id, {TYPED_OUTPUT} FROM parsed WHERE status = 'accepted')
),
columns_of_baseline AS (
  SELECT unnest([{", ".join("'" + c + "'" for c in CATEGORY_COLUMNS)}]) AS column_name,
         unnest([{", ".join(f"trim({c}, ' ')" for c in CATEGORY_COLUMNS)}]) AS value
  FROM subscriber_rows
),
in_file AS (SELECT file_id, column_name, value, count(*) AS n FROM columns_of_files GROUP BY ALL),
in_baseline AS (SELECT column_name, value, count(*) AS n FROM columns_of_baseline GROUP BY ALL),
files AS (SELECT file_id, column_name, sum(n) AS rows FROM in_file GROUP BY ALL),
every_value AS (
  SELECT file_id, column_name, value FROM in_file
  UNION SELECT file_id, column_name, value FROM files JOIN in_baseline USING (column_name)
)
SELECT v.file_id, v.column_name, CAST(any_value(files.rows) AS BIGINT) AS rows, count(*) FILTER (b.n IS NULL) AS new_values,
       sum(abs(coalesce(f.n, 0) / files.rows - coalesce(b.n, 0) / (SELECT nullif(count(*), 0) FROM subscriber_rows))) / 2 AS distance
FROM every_value v
JOIN files ON files.file_id = v.file_id AND files.column_name = v.column_name
LEFT JOIN in_file f ON f.file_id = v.file_id AND f.column_name = v.column_name AND f.value IS NOT DISTINCT FROM v.value
LEFT JOIN in_baseline b ON b.column_name = v.column_name AND b.value IS NOT DISTINCT FROM v.value
GROUP BY 1, 2"""

# Silver without the file that was received last of those with raw rows.
FILE_WITHDRAWAL = "WITH " + SILVER_CTE.replace("FROM subscriber_rows)", """FROM subscriber_rows WHERE file_id <> (
  SELECT file_id FROM landing_files WHERE file_id IN (SELECT file_id FROM subscriber_rows)
  ORDER BY received_at DESC NULLS LAST, file_id DESC LIMIT 1))""", 1) + "\nSELECT * FROM silver"

_STATE = ", ".join(c for c in RAW_COLUMNS + ["IsSenior"] if c not in ("file_id", "snapshot_at", "loaded_at"))
_EARLY = "(SELECT * FROM subscriber_rows WHERE loaded_at <= (SELECT max(loaded_at) - INTERVAL 30 DAY FROM subscriber_rows))"
# The valid fact, and whether a subscriber's state differs from that of the rows loaded until 30 days before the last.
GOLD_INCREMENTAL_REFRESH = f"""
WITH now AS ({SILVER_CLEAN}),
before AS ({SILVER_CLEAN.replace("FROM subscriber_rows)", f"FROM {_EARLY} e)", 1)}),
changed AS (SELECT customerID FROM (SELECT {_STATE} FROM now EXCEPT SELECT {_STATE} FROM before))
SELECT {_FACT}, customerID IN (SELECT customerID FROM changed) AS refreshed FROM now
WHERE Contract IS NOT NULL AND InternetService IS NOT NULL AND PaymentMethod IS NOT NULL"""


def _layer_counts(source: str, column: str) -> str:
    silver = SILVER_CLEAN.replace("FROM subscriber_rows)", f"FROM {source})", 1)
    key = lambda table, name: f"SELECT 'gold.{table}', count(DISTINCT {name}) FROM s"
    return f"""
WITH s AS ({silver})
SELECT 'bronze.subscriber_rows' AS table_name, count(*) AS {column} FROM {source}
UNION ALL SELECT 'silver.subscribers', count(*) FROM s
UNION ALL {key("dim_customer", "customerID")} UNION ALL {key("dim_contract", "Contract")}
UNION ALL {key("dim_services", "InternetService")} UNION ALL {key("dim_payment", "PaymentMethod")}
UNION ALL SELECT 'gold.fact_churn', count(*) FROM s WHERE Contract IS NOT NULL AND InternetService IS NOT NULL AND PaymentMethod IS NOT NULL"""


_OTHERS = "(SELECT * FROM subscriber_rows WHERE coalesce(lower(trim(customerID, ' ' || chr(9))) <> '0000-qtest', true)) o"
# Rows of every layer with and without the house test account.
SUBSCRIBER_ERASURE = f"SELECT * FROM ({_layer_counts('subscriber_rows', 'rows_before')}) JOIN ({_layer_counts(_OTHERS, 'rows_after')}) USING (table_name)"

# Raw rows with the plan version valid at their load time.
PLAN_AT_TIME = f"""
WITH versions AS ({SUBSCRIBER_HISTORY})
SELECT trim(r.customerID, ' ') AS customerID, r.file_id, r.snapshot_at, r.loaded_at, v.version, v.valid_from,
       {", ".join("v." + c.strip() for c in _PLAN.split(","))}, v.valid_from > r.snapshot_at AS outdated
FROM subscriber_rows r LEFT JOIN versions v
  ON v.customerID = trim(r.customerID, ' ') AND v.valid_from <= r.loaded_at AND (v.valid_to > r.loaded_at OR v.valid_to IS NULL)"""
