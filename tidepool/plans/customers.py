"""Jobs over shop customers: text checks, duplicate search, keys and governance.

Customer data is dirty (blank-padded or upper-case names and e-mails, three
phone formats, accented cities), and the governance jobs publish it per role:
masked columns, filtered rows, or both.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import policies
from tidepool.operators.models import write_table
from tidepool.operators.sequence import Sequence, number_rows
from tidepool.session import bounded_broadcast, new_run_dir
from tidepool.sources.tables import read_table


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_customers")


# ---------------------------------------------------------------------------
# Text functions

def customers_per_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per e-mail domain: ``split_part(email, '@', 2)``, kept as stored."""
    c = _customers(spark, tables_dir).filter(F.col("email").isNotNull())
    return (c.groupBy(F.split_part("email", F.lit("@"), F.lit(2)).alias("domain"))
            .agg(F.count(F.lit(1)).alias("customers")))


EMAIL_DOMAINS_SQL = """
SELECT split_part(email, '@', 2) AS domain, CAST(COUNT(*) AS BIGINT) AS customers
FROM shop_customers WHERE email IS NOT NULL GROUP BY 1
"""

# Accepted e-mail shape, matched against the whole value, case-sensitive.
EMAIL_PATTERN = "[a-z0-9._-]+@[a-z0-9-]+([.][a-z0-9-]+)+"


def email_and_phone_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-value e-mail pattern check and phone numbers stripped to digits."""
    c = _customers(spark, tables_dir)
    return c.select("customer_id",
                    F.col("email").rlike(f"^(?:{EMAIL_PATTERN})\\z").alias("email_valid"),
                    F.regexp_replace("phone", "[^0-9]", "").alias("phone_digits"))


EMAIL_AND_PHONE_SQL = f"""
SELECT customer_id, regexp_full_match(email, '{EMAIL_PATTERN}') AS email_valid,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits FROM shop_customers
"""


def likely_duplicate_customers(spark: SparkSession, tables_dir: str, max_distance: int = 1) -> DataFrame:
    """Pairs of customers in one city with one last name and first names within one edit.

    Candidates meet through a deletion neighbourhood: each normalised first
    name is emitted with every variant that drops one character.  Two names
    within one edit always share a variant, so joining on (city, last name,
    variant) finds every qualifying pair without forming all pairs of a
    group; ``levenshtein`` then confirms each candidate.
    """
    if max_distance != 1:
        raise ValueError("the deletion neighbourhood covers distance 1")
    c = (_customers(spark, tables_dir).filter(F.col("city").isNotNull())
         .select("customer_id", "city", F.lower(F.trim("last_name")).alias("last"),
                 F.lower(F.trim("first_name")).alias("first")))
    first = F.col("first")
    drops = F.transform(F.sequence(F.lit(1), F.length(first)),
                        lambda i: F.concat(F.substr(first, F.lit(1), i - 1), F.substr(first, i + 1)))
    variants = F.array_distinct(F.concat(F.array(first),
                                         F.when(F.length(first) > 0, drops).otherwise(F.array())))
    keyed = c.select("customer_id", "city", "last", "first", F.explode(variants).alias("variant"))
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = (a.join(b, (F.col("a.city") == F.col("b.city")) & (F.col("a.last") == F.col("b.last"))
                    & (F.col("a.variant") == F.col("b.variant"))
                    & (F.col("a.customer_id") < F.col("b.customer_id")))
             .select(F.col("a.customer_id").alias("customer_id_a"), F.col("b.customer_id").alias("customer_id_b"),
                     F.col("a.first").alias("fa"), F.col("b.first").alias("fb"))
             .distinct())
    return (pairs.select("customer_id_a", "customer_id_b", F.levenshtein("fa", "fb").alias("distance"))
            .filter(F.col("distance") <= max_distance))


LIKELY_DUPLICATES_SQL = """
WITH c AS (SELECT customer_id, city, lower(trim(last_name)) AS ln, lower(trim(first_name)) AS fn
           FROM shop_customers WHERE city IS NOT NULL)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
       CAST(levenshtein(a.fn, b.fn) AS INT) AS distance
FROM c a JOIN c b ON a.city = b.city AND a.ln = b.ln AND a.customer_id < b.customer_id
WHERE levenshtein(a.fn, b.fn) <= 1
"""


# ---------------------------------------------------------------------------
# Masks

PRIVILEGED_FOR_SCORES = ("admin", "risk_analyst")
PRIVILEGED_FOR_PHONES = ("admin", "finance")


def constant_masked_customers(spark: SparkSession, tables_dir: str,
                              roles: tuple[str, ...] = ("admin", "viewer")) -> DataFrame:
    """Credit score and e-mail replaced by type-preserving constants for other roles."""
    c = _customers(spark, tables_dir)
    out = None
    for role in roles:
        ok = role in PRIVILEGED_FOR_SCORES
        part = c.select(F.lit(role).alias("role"), "customer_id",
                        policies.mask_with_constant(F.col("email"), ok, "****", "string").alias("email"),
                        policies.mask_with_constant(F.col("credit_score"), ok, 0, "int").alias("credit_score"))
        out = part if out is None else out.unionByName(part)
    return out


CONSTANT_MASKED_SQL = """
SELECT 'admin' AS role, customer_id, email, credit_score FROM shop_customers
UNION ALL SELECT 'viewer', customer_id, '****', 0 FROM shop_customers
"""


def partially_masked_phones(spark: SparkSession, tables_dir: str,
                            roles: tuple[str, ...] = ("admin", "viewer")) -> DataFrame:
    """Phones with only the first three, or the last four, characters shown."""
    c = _customers(spark, tables_dir)
    out = None
    for role in roles:
        ok = role in PRIVILEGED_FOR_PHONES
        part = c.select(F.lit(role).alias("role"), "customer_id",
                        policies.mask_keep_head(F.col("phone"), ok).alias("phone_head"),
                        policies.mask_keep_tail(F.col("phone"), ok).alias("phone_tail"))
        out = part if out is None else out.unionByName(part)
    return out


PARTIAL_PHONES_SQL = """
SELECT 'admin' AS role, customer_id, phone AS phone_head, phone AS phone_tail FROM shop_customers
UNION ALL SELECT 'viewer', customer_id, left(phone, 3) || '****', '******' || right(phone, 4) FROM shop_customers
"""


def hashed_emails(spark: SparkSession, tables_dir: str, roles: tuple[str, ...] = ("admin", "viewer"),
                  salt: str | None = None) -> DataFrame:
    """E-mails replaced by their SHA-256 digest for roles other than admin."""
    c = _customers(spark, tables_dir)
    out = None
    for role in roles:
        part = c.select(F.lit(role).alias("role"), "customer_id",
                        policies.mask_with_digest(F.col("email"), role == "admin", salt).alias("email"))
        out = part if out is None else out.unionByName(part)
    return out


HASHED_EMAILS_SQL = """
SELECT 'admin' AS role, customer_id, email FROM shop_customers
UNION ALL SELECT 'viewer', customer_id, sha256(email) FROM shop_customers
"""


class SurrogateMap:
    """Stable id-to-surrogate mapping, kept as a table and extended by later runs.

    New ids are numbered after the current maximum in the order of a keyed
    hash, so surrogates do not follow the real ids.
    """

    def __init__(self, path: str, salt: str = "tidepool"):
        self.path = path
        self.salt = salt
        self.version = 0
        self.table: DataFrame | None = None

    def extend(self, ids: DataFrame, id_col: str) -> DataFrame:
        spark = ids.sparkSession
        ids = ids.select(F.col(id_col).alias("real_id")).filter(F.col("real_id").isNotNull()).distinct()
        start = 1
        if self.table is not None:
            ids = ids.join(self.table.select("real_id"), "real_id", "left_anti")
            start = int(self.table.agg(F.coalesce(F.max("masked_id"), F.lit(0))).first()[0]) + 1
        order = [F.xxhash64(F.lit(self.salt), F.col("real_id")), F.col("real_id")]
        numbered, _ = number_rows(ids, order, start, "masked_id")
        combined = numbered if self.table is None else self.table.unionByName(numbered)
        self.version += 1
        self.table = write_table(combined, os.path.join(self.path, f"v={self.version}"))
        return self.table


def mask_ids(rows: DataFrame, mapping: DataFrame, id_col: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace ``id_col`` by its surrogate ``masked_id``; NULL or unknown ids become NULL.

    The mapping is broadcast when provably small; otherwise adaptive
    execution splits a skewed id's partition of the shuffle join.
    """
    lookup = bounded_broadcast(mapping.withColumnRenamed("real_id", id_col), max_broadcast_rows)
    return rows.join(lookup, id_col, "left").drop(id_col)


def surrogate_keyed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and their order counts joined on meaningless, stable surrogates.

    Orders are counted per customer before their ids are masked, so the
    masking join sees one row per customer however skewed the orders are.
    """
    run = new_run_dir(spark, "surrogates")
    customers = _customers(spark, tables_dir)
    mapping = SurrogateMap(os.path.join(run, "id_map")).extend(customers, "customer_id")
    masked_customers = mask_ids(customers.select("customer_id", "first_name", "last_name"), mapping, "customer_id")
    counts = (read_table(spark, tables_dir, "shop_orders").filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count_distinct("order_id").alias("n")))
    masked_counts = mask_ids(counts, mapping, "customer_id").filter(F.col("masked_id").isNotNull())
    return (masked_customers.join(masked_counts, "masked_id", "left")
            .select("masked_id", "first_name", "last_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("number_of_orders")))


# ---------------------------------------------------------------------------
# Row policies

def _role_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "role_map")


def customers_by_mapped_role(spark: SparkSession, tables_dir: str,
                             roles: tuple[str, ...] = ("admin", "sales_europe", "sales_asia", "intern")) -> DataFrame:
    """Customers visible per role through the role-to-country mapping table."""
    c = _customers(spark, tables_dir).select("customer_id", "country_code")
    mapping = _role_map(spark, tables_dir)
    out = None
    for role in roles:
        part = policies.rows_for_role_by_mapping(c, role, mapping, "country_code").select(
            F.lit(role).alias("role"), "customer_id", "country_code")
        out = part if out is None else out.unionByName(part)
    return out


MAPPED_ROLE_SQL = """
SELECT r.role, c.customer_id, c.country_code
FROM (VALUES ('admin'), ('sales_europe'), ('sales_asia'), ('intern')) r(role)
JOIN shop_customers c ON r.role = 'admin'
  OR EXISTS (SELECT 1 FROM role_map m WHERE m.role_name = r.role AND m.country_code = c.country_code)
"""

STATIC_COUNTRY_RULE = {"sales_germany": "DE", "sales_india": "IN"}


def customers_by_static_rule(spark: SparkSession, tables_dir: str,
                             roles: tuple[str, ...] = ("admin", "sales_germany", "sales_india", "intern")) -> DataFrame:
    """Customers visible per role under a fixed role-to-country rule."""
    c = _customers(spark, tables_dir).select("customer_id", "country_code")
    rule = {role: F.col("country_code") == country for role, country in STATIC_COUNTRY_RULE.items()}
    out = None
    for role in roles:
        part = policies.rows_for_role_by_rule(c, role, rule).select(
            F.lit(role).alias("role"), "customer_id", "country_code")
        out = part if out is None else out.unionByName(part)
    return out


STATIC_RULE_SQL = """
SELECT 'admin' AS role, customer_id, country_code FROM shop_customers
UNION ALL SELECT 'sales_germany', customer_id, country_code FROM shop_customers WHERE country_code = 'DE'
UNION ALL SELECT 'sales_india', customer_id, country_code FROM shop_customers WHERE country_code = 'IN'
"""


def governed_customers(customers: DataFrame, role: str, mapping: DataFrame) -> DataFrame:
    """The governed table for one role: rows filtered on raw values, then masked."""
    visible = policies.rows_for_role_by_mapping(customers, role, mapping, "country_code")
    ok = role == "admin"
    return visible.select(
        "customer_id", "country_code",
        policies.mask_with_constant(F.col("email"), ok, "****", "string").alias("email"),
        policies.mask_with_constant(F.col("credit_score"), ok, 0, "int").alias("credit_score"))


def governed_country_summary(spark: SparkSession, tables_dir: str,
                             roles: tuple[str, ...] = ("admin", "sales_europe", "auditor")) -> DataFrame:
    """Per role, a country summary computed on top of that role's governed table."""
    run = new_run_dir(spark, "governed")
    customers = _customers(spark, tables_dir)
    mapping = _role_map(spark, tables_dir)
    out = None
    for role in roles:
        published = write_table(governed_customers(customers, role, mapping), os.path.join(run, role))
        part = (published.groupBy("country_code")
                .agg(F.count(F.lit(1)).alias("customers"), F.count("email").alias("with_email"),
                     F.avg("credit_score").cast("double").alias("avg_credit_score"))
                .select(F.lit(role).alias("role"), "country_code", "customers", "with_email", "avg_credit_score"))
        out = part if out is None else out.unionByName(part)
    return out


GOVERNED_SUMMARY_SQL = """
SELECT 'admin' AS role, country_code, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(email) AS BIGINT) AS with_email, AVG(credit_score) AS avg_credit_score
FROM shop_customers GROUP BY country_code
UNION ALL
SELECT r.role, c.country_code, COUNT(*), COUNT(*), 0.0
FROM (VALUES ('sales_europe'), ('auditor')) r(role)
JOIN shop_customers c
  ON c.country_code IN (SELECT country_code FROM role_map WHERE role_name = r.role)
GROUP BY r.role, c.country_code
"""


# ---------------------------------------------------------------------------
# Surrogate keys in batches

def customer_keys_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keys in (signup_date, customer_id) order; batch 2 continues batch 1."""
    import datetime as dt
    c = _customers(spark, tables_dir).select("customer_id", "signup_date")
    seq = Sequence(start=1, path=os.path.join(new_run_dir(spark, "customer_keys"), "sequence"), spark=spark)
    split = F.lit(dt.date(2024, 1, 1))
    order = [F.col("signup_date").asc_nulls_last(), F.col("customer_id")]
    first = seq.assign(c.filter(F.col("signup_date") < split), order, "customer_sk")
    second = seq.assign(c.filter(~F.coalesce(F.col("signup_date") < split, F.lit(False))), order, "customer_sk")
    return (first.select("customer_id", "customer_sk", F.lit(1).alias("batch"))
            .unionByName(second.select("customer_id", "customer_sk", F.lit(2).alias("batch"))))


CUSTOMER_KEYS_SQL = """
WITH b AS (SELECT customer_id, signup_date,
                  CASE WHEN signup_date < DATE '2024-01-01' THEN 1 ELSE 2 END AS batch FROM shop_customers)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY batch ORDER BY signup_date NULLS LAST, customer_id)
            + CASE WHEN batch = 2 THEN (SELECT COUNT(*) FROM b WHERE batch = 1) ELSE 0 END AS BIGINT) AS customer_sk,
       batch
FROM b
"""


# ---------------------------------------------------------------------------
# Dynamic table: visible customers per sales role

def visible_customers_per_role(inputs: dict[str, DataFrame]) -> DataFrame:
    """Definition: role map joined to customers; distinct countries and customers per role.

    The role map is broadcast once it is proven small, so a country holding
    most customers never becomes one shuffle partition.
    """
    roles = bounded_broadcast(inputs["role_map"].select("role_name", "country_code"), 100_000)
    return (inputs["shop_customers"].select("customer_id", "country_code").join(roles, "country_code")
            .groupBy("role_name")
            .agg(F.count_distinct("country_code").alias("countries"),
                 F.count_distinct("customer_id").alias("customers")))


def roles_touched_by_role_map(changed: DataFrame, old: dict, new: dict) -> DataFrame:
    return changed.select("role_name")


def roles_touched_by_customers(changed: DataFrame, old: dict, new: dict) -> DataFrame:
    countries = changed.select("country_code").distinct()
    maps = old["role_map"].unionByName(new["role_map"])
    return maps.join(countries, "country_code", "left_semi").select("role_name")


ROLE_SUMMARY_AFFECTED = {"role_map": roles_touched_by_role_map, "shop_customers": roles_touched_by_customers}


def clean_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized contact rows: tidy names, a full name, a normalised e-mail and a phone shape.

    Names are trimmed and capitalised, the e-mail trimmed and lower-cased
    (NULL when it lacks exactly one '@'), the city defaults to 'unknown', and
    the phone is classified by its written format.
    """
    c = _customers(spark, tables_dir)
    first = F.initcap(F.lower(F.trim("first_name")))
    last = F.initcap(F.lower(F.trim("last_name")))
    email = F.lower(F.trim("email"))
    one_at = F.size(F.split(email, "@", -1)) == 2
    phone = F.col("phone")
    shape = (F.when(phone.isNull(), "missing").when(phone.startswith("+"), "international")
             .when(phone.startswith("("), "area code").otherwise("other"))
    return c.select("customer_id", first.alias("first_name"), last.alias("last_name"),
                    F.concat_ws(" ", first, last).alias("full_name"),
                    F.when(one_at, email).alias("email"),
                    F.nvl(F.col("city"), F.lit("unknown")).alias("city"),
                    F.length(F.regexp_replace(F.coalesce(phone, F.lit("")), "[^0-9]", "")).alias("phone_digits"),
                    shape.alias("phone_shape"))


CLEAN_CONTACTS_SQL = """
SELECT customer_id,
  upper(left(lower(trim(first_name)), 1)) || substr(lower(trim(first_name)), 2) AS first_name,
  upper(left(lower(trim(last_name)), 1)) || substr(lower(trim(last_name)), 2) AS last_name,
  concat_ws(' ', upper(left(lower(trim(first_name)), 1)) || substr(lower(trim(first_name)), 2),
                 upper(left(lower(trim(last_name)), 1)) || substr(lower(trim(last_name)), 2)) AS full_name,
  CASE WHEN len(string_split(lower(trim(email)), '@')) = 2 THEN lower(trim(email)) END AS email,
  COALESCE(city, 'unknown') AS city,
  CAST(length(regexp_replace(COALESCE(phone, ''), '[^0-9]', '', 'g')) AS INT) AS phone_digits,
  CASE WHEN phone IS NULL THEN 'missing' WHEN phone LIKE '+%' THEN 'international'
       WHEN phone LIKE '(%' THEN 'area code' ELSE 'other' END AS phone_shape
FROM shop_customers
"""


# ---------------------------------------------------------------------------
# Privacy review

CONTACT_COLUMNS = "(?i).*(name|email|phone).*"


def contact_columns(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = ("shop_customers", "crm_changes", "staff"),
                    pattern: str = CONTACT_COLUMNS) -> DataFrame:
    """How filled the columns are whose names suggest contact data, chosen from the tables' columns as they are."""
    reports = []
    for table in tables:
        rows = read_table(spark, tables_dir, table)
        chosen = rows.select(rows.colRegex(f"`{pattern}`")).columns
        counts = rows.agg(F.count("*").alias("rows"), *[F.count(c).alias(f"filled {c}") for c in chosen],
                          *[F.count_distinct(c).alias(f"distinct {c}") for c in chosen])
        reports.append(counts.select(F.explode(F.array(*[F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows").alias("row_count"),
            F.col(f"filled {c}").alias("filled"), F.col(f"distinct {c}").alias("distinct_values")) for c in chosen]))).select("col.*"))
    return reduce(DataFrame.unionByName, reports)


CONTACT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count, COUNT({column}) AS filled, "
    f"COUNT(DISTINCT {column}) AS distinct_values FROM {table}"
    for table, columns in {"shop_customers": ["first_name", "last_name", "email", "phone"],
                           "crm_changes": ["cust_name", "email"], "staff": ["ename", "email"]}.items() for column in columns)
