"""Staff, manager and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.functions.ids import display_id, fixed_display_id
from attar.functions.numbering import consecutive_rank
from attar.sources.schemas import EMPLOYEE_CATEGORIES, MANAGER_CATEGORIES
from attar.sources.shop import Shop

PERSON_COLS = ("person_name", "phone_num", "address")


def employees(shop: Shop) -> DataFrame:
    return shop.staff.where(F.col("category").isin(*EMPLOYEE_CATEGORIES))


def managers(shop: Shop) -> DataFrame:
    return shop.staff.where(F.col("category").isin(*MANAGER_CATEGORIES))


def _people(shop: Shop) -> DataFrame:
    return shop.person.select("person_id", *PERSON_COLS)


def site_manager(shop: Shop, category: str, site: str) -> DataFrame:
    """(site, manager staff_id): the smallest staff_id of that manager category per site."""
    return (shop.staff.where((F.col("category") == category) & F.col(site).isNotNull())
            .groupBy(site).agg(F.min("staff_id").alias("manager_id")))


def _roster(shop: Shop, site: str) -> DataFrame:
    return (employees(shop).where(F.col(site).isNotNull()).join(_people(shop), "person_id")
            .select(site, "staff_id", display_id(F.col("category"), F.col("staff_id")).alias("display_id"),
                    "person_id", *PERSON_COLS, "category", "salary"))


def branch_roster(shop: Shop) -> DataFrame:
    """Employees of every branch with personal data, whatever their employee category."""
    return _roster(shop, "branch_id")


def warehouse_roster(shop: Shop) -> DataFrame:
    """Employees of every warehouse with personal data."""
    return _roster(shop, "warehouse_id")


def _roster_sql(site: str) -> str:
    return f"""
SELECT s.{site}, s.staff_id,
       CASE s.category WHEN 'branchEmployee' THEN 'BE' ELSE 'WE' END || CAST(s.staff_id AS VARCHAR) AS display_id,
       s.person_id, p.person_name, p.phone_num, p.address, s.category, s.salary
FROM staff s JOIN person p ON p.person_id = s.person_id
WHERE s.category IN ('branchEmployee', 'warehouseEmployee') AND s.{site} IS NOT NULL
"""


BRANCH_ROSTER_SQL = _roster_sql("branch_id")
WAREHOUSE_ROSTER_SQL = _roster_sql("warehouse_id")


def employees_with_manager(shop: Shop) -> DataFrame:
    """Each branch employee beside the branch manager's id, name and phone, or placeholders."""
    mgr = (site_manager(shop, "branchManager", "branch_id").alias("m")
           .join(shop.staff.select("staff_id", "person_id").alias("ms"),
                 F.col("m.manager_id") == F.col("ms.staff_id"))
           .join(shop.person.select("person_id", F.col("person_name").alias("mname"),
                                    F.col("phone_num").alias("mphone")), "person_id", "left")
           .select("branch_id", "manager_id", "mname", "mphone"))
    emp = employees(shop).where(F.col("branch_id").isNotNull()).join(_people(shop), "person_id")
    name = F.when(F.col("mname").isNull() | (F.col("mname") == ""), F.lit("Not Assigned")).otherwise(F.col("mname"))
    phone = F.coalesce(F.col("mphone").cast("string"), F.lit("N/A"))
    return (emp.join(mgr, "branch_id", "left")
            .select("branch_id", "staff_id", "person_name", "phone_num", "category", "salary",
                    "manager_id", name.alias("manager_name"), phone.alias("manager_phone")))


EMPLOYEES_WITH_MANAGER_SQL = """
WITH m AS (SELECT branch_id, MIN(staff_id) manager_id FROM staff WHERE category = 'branchManager' AND branch_id IS NOT NULL GROUP BY branch_id),
mp AS (SELECT m.branch_id, m.manager_id, p.person_name mname, p.phone_num mphone
       FROM m JOIN staff s ON s.staff_id = m.manager_id LEFT JOIN person p ON p.person_id = s.person_id)
SELECT s.branch_id, s.staff_id, p.person_name, p.phone_num, s.category, s.salary, mp.manager_id,
       CASE WHEN mp.mname IS NULL OR mp.mname = '' THEN 'Not Assigned' ELSE mp.mname END AS manager_name,
       COALESCE(CAST(mp.mphone AS VARCHAR), 'N/A') AS manager_phone
FROM staff s JOIN person p ON p.person_id = s.person_id LEFT JOIN mp ON mp.branch_id = s.branch_id
WHERE s.category IN ('branchEmployee', 'warehouseEmployee') AND s.branch_id IS NOT NULL
"""


def salary_ranking(shop: Shop) -> DataFrame:
    """All employees of the chain by salary, highest first; only rank 1 is flagged."""
    emp = employees(shop).join(_people(shop), "person_id").select(
        "staff_id", "person_name", "phone_num", "salary")
    ranked = consecutive_rank(emp, [F.col("salary").desc_nulls_last(), F.col("staff_id").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "staff_id", "person_name", "phone_num",
                         "salary", (F.col("rank") == 1).alias("is_highest"))


SALARY_RANKING_SQL = """
WITH e AS (SELECT s.staff_id, p.person_name, p.phone_num, s.salary FROM staff s JOIN person p ON p.person_id = s.person_id
           WHERE s.category IN ('branchEmployee', 'warehouseEmployee')),
r AS (SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, staff_id) AS INTEGER) rank, * FROM e)
SELECT rank, staff_id, person_name, phone_num, salary, rank = 1 AS is_highest FROM r
"""


def warehouse_salary_ranking(shop: Shop) -> DataFrame:
    """Employees of each warehouse by salary, highest first; each warehouse's rank 1 flagged."""
    w = Window.partitionBy("warehouse_id").orderBy(F.col("salary").desc_nulls_last(), "staff_id")
    return (employees(shop).where(F.col("warehouse_id").isNotNull()).join(_people(shop), "person_id")
            .withColumn("rank", F.row_number().over(w))
            .select("warehouse_id", "rank", "staff_id", "person_name", "phone_num", "salary",
                    (F.col("rank") == 1).alias("is_highest")))


WAREHOUSE_SALARY_RANKING_SQL = """
WITH e AS (SELECT s.warehouse_id, s.staff_id, p.person_name, p.phone_num, s.salary FROM staff s JOIN person p ON p.person_id = s.person_id
           WHERE s.category IN ('branchEmployee', 'warehouseEmployee') AND s.warehouse_id IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (PARTITION BY warehouse_id ORDER BY salary DESC NULLS LAST, staff_id) AS INTEGER) rank, * FROM e)
SELECT warehouse_id, rank, staff_id, person_name, phone_num, salary, rank = 1 AS is_highest FROM r
"""


def employee_profiles(shop: Shop) -> DataFrame:
    """Every branch and warehouse employee with personal data and the names of their sites."""
    b = shop.branch.select("branch_id", "branch_name", "branch_location")
    w = shop.warehouse.select("warehouse_id", "warehouse_location")
    return (employees(shop).join(_people(shop), "person_id")
            .join(b, "branch_id", "left").join(w, "warehouse_id", "left")
            .select("staff_id", display_id(F.col("category"), F.col("staff_id")).alias("display_id"),
                    "category", "salary", "person_id", *PERSON_COLS, "branch_id", "branch_name",
                    "branch_location", "warehouse_id", "warehouse_location"))


EMPLOYEE_PROFILES_SQL = """
SELECT s.staff_id, CASE s.category WHEN 'branchEmployee' THEN 'BE' ELSE 'WE' END || CAST(s.staff_id AS VARCHAR) AS display_id,
       s.category, s.salary, s.person_id, p.person_name, p.phone_num, p.address, s.branch_id, b.branch_name,
       b.branch_location, s.warehouse_id, w.warehouse_location
FROM staff s JOIN person p ON p.person_id = s.person_id
LEFT JOIN branch b ON b.branch_id = s.branch_id LEFT JOIN warehouse w ON w.warehouse_id = s.warehouse_id
WHERE s.category IN ('branchEmployee', 'warehouseEmployee')
"""


def manager_profiles(shop: Shop) -> DataFrame:
    """Every branch and warehouse manager with personal data and their site's details."""
    b = shop.branch.select("branch_id", "branch_name", "branch_location")
    w = shop.warehouse.select("warehouse_id", "warehouse_location", "warehouse_capacity")
    return (managers(shop).join(_people(shop), "person_id")
            .join(b, "branch_id", "left").join(w, "warehouse_id", "left")
            .select("staff_id", display_id(F.col("category"), F.col("staff_id")).alias("display_id"),
                    "category", "salary", "person_id", *PERSON_COLS, "branch_id", "branch_name",
                    "branch_location", "warehouse_id", "warehouse_location", "warehouse_capacity"))


MANAGER_PROFILES_SQL = """
SELECT s.staff_id, CASE s.category WHEN 'branchManager' THEN 'BM' ELSE 'WM' END || CAST(s.staff_id AS VARCHAR) AS display_id,
       s.category, s.salary, s.person_id, p.person_name, p.phone_num, p.address, s.branch_id, b.branch_name,
       b.branch_location, s.warehouse_id, w.warehouse_location, w.warehouse_capacity
FROM staff s JOIN person p ON p.person_id = s.person_id
LEFT JOIN branch b ON b.branch_id = s.branch_id LEFT JOIN warehouse w ON w.warehouse_id = s.warehouse_id
WHERE s.category IN ('branchManager', 'warehouseManager')
"""


def customer_profiles(shop: Shop) -> DataFrame:
    """Every customer: customer id, display id and personal data."""
    return (shop.person.where(F.col("customer_id").isNotNull())
            .select("customer_id", fixed_display_id("C", F.col("customer_id")).alias("display_id"),
                    "person_id", *PERSON_COLS))


CUSTOMER_PROFILES_SQL = """
SELECT customer_id, 'C' || CAST(customer_id AS VARCHAR) AS display_id, person_id, person_name, phone_num, address
FROM person WHERE customer_id IS NOT NULL
"""


def hiring_eligibility(shop: Shop) -> DataFrame:
    """For every person named in a hiring post: may they be hired, with status and message."""
    ids = (shop.shop_command.where((F.col("command") == "hire_employee") & F.col("person_id").isNotNull())
           .select("person_id").distinct())
    roles = (shop.staff.groupBy("person_id")
             .agg(F.max(F.col("category").isin(*MANAGER_CATEGORIES).cast("int")).alias("is_mgr"),
                  F.max(F.col("category").isin(*EMPLOYEE_CATEGORIES).cast("int")).alias("is_emp")))
    known = shop.person.select("person_id").distinct().withColumn("known", F.lit(True))
    j = ids.join(known, "person_id", "left").join(roles, "person_id", "left")
    status = (F.when(F.col("known").isNull(), F.struct(F.lit("ok").alias("s"), F.lit("New Person").alias("m")))
              .when(F.col("is_mgr") == 1, F.struct(F.lit("error").alias("s"), F.lit("Already a Manager").alias("m")))
              .when(F.col("is_emp") == 1, F.struct(F.lit("error").alias("s"), F.lit("Already an Employee").alias("m")))
              .otherwise(F.struct(F.lit("ok").alias("s"), F.lit("Person exists").alias("m"))))
    return j.select("person_id", status.alias("r")).select("person_id", F.col("r.s").alias("status"),
                                                           F.col("r.m").alias("message"))


HIRING_ELIGIBILITY_SQL = """
WITH ids AS (SELECT DISTINCT person_id FROM shop_command WHERE command = 'hire_employee' AND person_id IS NOT NULL)
SELECT i.person_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = i.person_id) THEN 'ok'
       WHEN EXISTS (SELECT 1 FROM staff s WHERE s.person_id = i.person_id AND s.category IN ('branchManager','warehouseManager')) THEN 'error'
       WHEN EXISTS (SELECT 1 FROM staff s WHERE s.person_id = i.person_id AND s.category IN ('branchEmployee','warehouseEmployee')) THEN 'error'
       ELSE 'ok' END AS status,
  CASE WHEN NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = i.person_id) THEN 'New Person'
       WHEN EXISTS (SELECT 1 FROM staff s WHERE s.person_id = i.person_id AND s.category IN ('branchManager','warehouseManager')) THEN 'Already a Manager'
       WHEN EXISTS (SELECT 1 FROM staff s WHERE s.person_id = i.person_id AND s.category IN ('branchEmployee','warehouseEmployee')) THEN 'Already an Employee'
       ELSE 'Person exists' END AS message
FROM ids i
"""


def branch_contacts(shop: Shop) -> DataFrame:
    """Every branch with its manager's name, or 'Not Assigned'."""
    mgr = (site_manager(shop, "branchManager", "branch_id")
           .join(shop.staff.select(F.col("staff_id").alias("manager_id"), "person_id"), "manager_id")
           .join(shop.person.select("person_id", "person_name"), "person_id")
           .select("branch_id", F.col("person_name").alias("mname")))
    name = F.when(F.col("mname").isNull() | (F.col("mname") == ""), F.lit("Not Assigned")).otherwise(F.col("mname"))
    return (shop.branch.select("branch_id", "branch_name", "branch_location").join(mgr, "branch_id", "left")
            .select("branch_id", "branch_name", "branch_location", name.alias("manager_name")))


BRANCH_CONTACTS_SQL = """
WITH m AS (SELECT branch_id, MIN(staff_id) manager_id FROM staff WHERE category = 'branchManager' AND branch_id IS NOT NULL GROUP BY branch_id),
mp AS (SELECT m.branch_id, p.person_name mname FROM m JOIN staff s ON s.staff_id = m.manager_id JOIN person p ON p.person_id = s.person_id)
SELECT b.branch_id, b.branch_name, b.branch_location,
       CASE WHEN mp.mname IS NULL OR mp.mname = '' THEN 'Not Assigned' ELSE mp.mname END AS manager_name
FROM branch b LEFT JOIN mp ON mp.branch_id = b.branch_id
"""


def warehouse_contacts(shop: Shop) -> DataFrame:
    """Warehouses serving a known branch, with phone, branch name and warehouse manager."""
    mgr = (site_manager(shop, "warehouseManager", "warehouse_id")
           .join(shop.staff.select(F.col("staff_id").alias("manager_id"), "person_id"), "manager_id")
           .join(shop.person.select("person_id", "person_name", "phone_num"), "person_id")
           .select("warehouse_id", F.col("phone_num").alias("manager_phone"),
                   F.col("person_name").alias("manager_name")))
    return (shop.warehouse.join(shop.branch.select("branch_id", "branch_name"), "branch_id")
            .join(mgr, "warehouse_id", "left")
            .select("warehouse_id", "branch_id", "warehouse_location", "warehouse_phone_num",
                    "manager_phone", "manager_name", "branch_name"))


WAREHOUSE_CONTACTS_SQL = """
WITH m AS (SELECT warehouse_id, MIN(staff_id) manager_id FROM staff WHERE category = 'warehouseManager' AND warehouse_id IS NOT NULL GROUP BY warehouse_id),
mp AS (SELECT m.warehouse_id, p.phone_num manager_phone, p.person_name manager_name FROM m JOIN staff s ON s.staff_id = m.manager_id JOIN person p ON p.person_id = s.person_id)
SELECT w.warehouse_id, w.branch_id, w.warehouse_location, w.warehouse_phone_num, mp.manager_phone, mp.manager_name, b.branch_name
FROM warehouse w JOIN branch b ON b.branch_id = w.branch_id LEFT JOIN mp ON mp.warehouse_id = w.warehouse_id
"""


def employees_per_branch(shop: Shop) -> DataFrame:
    """Headcount of every branch, managers not counted, zero included."""
    n = employees(shop).groupBy("branch_id").agg(F.count("*").alias("n"))
    return (shop.branch.select("branch_id", "branch_name", "branch_location").join(n, "branch_id", "left")
            .select("branch_id", "branch_name", "branch_location",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("employee_count")))


EMPLOYEES_PER_BRANCH_SQL = """
SELECT b.branch_id, b.branch_name, b.branch_location,
       CAST((SELECT COUNT(*) FROM staff s WHERE s.branch_id = b.branch_id AND s.category IN ('branchEmployee','warehouseEmployee')) AS BIGINT) AS employee_count
FROM branch b
"""


def employees_per_warehouse(shop: Shop) -> DataFrame:
    """Headcount of every warehouse, managers not counted, zero included."""
    n = employees(shop).groupBy("warehouse_id").agg(F.count("*").alias("n"))
    return (shop.warehouse.select("warehouse_id").join(n, "warehouse_id", "left")
            .select("warehouse_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("employee_count")))


EMPLOYEES_PER_WAREHOUSE_SQL = """
SELECT w.warehouse_id,
       CAST((SELECT COUNT(*) FROM staff s WHERE s.warehouse_id = w.warehouse_id AND s.category IN ('branchEmployee','warehouseEmployee')) AS BIGINT) AS employee_count
FROM warehouse w
"""


def roster_preview(shop: Shop, k: int = 2) -> DataFrame:
    """The first k employees (by staff_id) of every branch and every warehouse."""
    emp = employees(shop).join(shop.person.select("person_id", "person_name"), "person_id")
    by_branch = emp.where(F.col("branch_id").isNotNull()).select(
        F.lit("branch").alias("site_type"), F.col("branch_id").cast("string").alias("site_id"),
        "staff_id", "person_name", "category")
    by_wh = emp.where(F.col("warehouse_id").isNotNull()).select(
        F.lit("warehouse").alias("site_type"), F.col("warehouse_id").alias("site_id"),
        "staff_id", "person_name", "category")
    w = Window.partitionBy("site_type", "site_id").orderBy("staff_id")
    return (by_branch.unionByName(by_wh).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("site_type", "site_id", "rank", "staff_id", "person_name", "category"))


def roster_preview_sql(k: int = 2) -> str:
    return f"""
WITH e AS (SELECT s.*, p.person_name FROM staff s JOIN person p ON p.person_id = s.person_id
           WHERE s.category IN ('branchEmployee','warehouseEmployee')),
u AS (SELECT 'branch' site_type, CAST(branch_id AS VARCHAR) site_id, staff_id, person_name, category FROM e WHERE branch_id IS NOT NULL
      UNION ALL SELECT 'warehouse', warehouse_id, staff_id, person_name, category FROM e WHERE warehouse_id IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY site_type, site_id ORDER BY staff_id) AS INTEGER) rank FROM u)
SELECT site_type, site_id, rank, staff_id, person_name, category FROM r WHERE rank <= {int(k)}
"""


def scope_to_staff(shop: Shop) -> DataFrame:
    """Each posting staff member's site and the number of open requests there."""
    callers = (shop.shop_command.where(F.col("employee_id").isNotNull())
               .select(F.col("employee_id").alias("staff_id")).distinct()
               .join(shop.staff, "staff_id"))
    is_b = F.col("category").isin("branchEmployee", "branchManager")
    is_w = F.col("category").isin("warehouseEmployee", "warehouseManager")
    sited = callers.select(
        "staff_id",
        F.when(is_b & F.col("branch_id").isNotNull(), F.lit("branch"))
         .when(is_w & F.col("warehouse_id").isNotNull(), F.lit("warehouse")).alias("site_type"),
        F.when(is_b, F.col("branch_id").cast("string")).when(is_w, F.col("warehouse_id")).alias("site_id"))
    sited = sited.withColumn("site_id", F.when(F.col("site_type").isNotNull(), F.col("site_id")))
    pending = shop.order_request.where(F.col("req_status").startswith("PENDING"))
    per_site = (pending.select(F.lit("branch").alias("site_type"), F.col("branch_id").cast("string").alias("site_id"))
                .unionByName(pending.select(F.lit("warehouse").alias("site_type"), F.col("warehouse_id").alias("site_id")))
                .where(F.col("site_id").isNotNull())
                .groupBy("site_type", "site_id").agg(F.count("*").alias("n")))
    return (sited.join(per_site, ["site_type", "site_id"], "left")
            .select("staff_id", "site_type", "site_id",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("pending_requests")))


SCOPE_TO_STAFF_SQL = """
WITH c AS (SELECT s.* FROM staff s WHERE s.staff_id IN (SELECT employee_id FROM shop_command WHERE employee_id IS NOT NULL)),
x AS (SELECT staff_id,
        CASE WHEN category IN ('branchEmployee','branchManager') AND branch_id IS NOT NULL THEN 'branch'
             WHEN category IN ('warehouseEmployee','warehouseManager') AND warehouse_id IS NOT NULL THEN 'warehouse' END site_type,
        CASE WHEN category IN ('branchEmployee','branchManager') AND branch_id IS NOT NULL THEN CAST(branch_id AS VARCHAR)
             WHEN category IN ('warehouseEmployee','warehouseManager') AND warehouse_id IS NOT NULL THEN warehouse_id END site_id
      FROM c)
SELECT staff_id, site_type, site_id,
  CAST(CASE WHEN site_type = 'branch' THEN (SELECT COUNT(*) FROM order_request r WHERE CAST(r.branch_id AS VARCHAR) = x.site_id AND starts_with(r.req_status, 'PENDING'))
            WHEN site_type = 'warehouse' THEN (SELECT COUNT(*) FROM order_request r WHERE r.warehouse_id = x.site_id AND starts_with(r.req_status, 'PENDING'))
            ELSE 0 END AS BIGINT) AS pending_requests
FROM x
"""


def normalize_ids(shop: Shop) -> DataFrame:
    """Display id of every staff member and customer, and the id each display form parses to."""
    from attar.functions.ids import parse_display_id

    staff = shop.staff.select(F.col("category").alias("role"), F.col("staff_id").alias("id"))
    cust = (shop.person.where(F.col("customer_id").isNotNull())
            .select(F.lit("customer").alias("role"), F.col("customer_id").alias("id")))
    both = staff.unionByName(cust).withColumn("display_id", display_id(F.col("role"), F.col("id")))
    return both.withColumn("parsed_id", parse_display_id(F.col("role"), F.col("display_id")))


NORMALIZE_IDS_SQL = """
WITH u AS (SELECT category AS role, staff_id AS id FROM staff
           UNION ALL SELECT 'customer', customer_id FROM person WHERE customer_id IS NOT NULL)
SELECT role, id,
  COALESCE(CASE role WHEN 'branchEmployee' THEN 'BE' WHEN 'warehouseEmployee' THEN 'WE'
                     WHEN 'branchManager' THEN 'BM' WHEN 'warehouseManager' THEN 'WM' WHEN 'customer' THEN 'C' END, '')
    || CAST(id AS VARCHAR) AS display_id,
  id AS parsed_id
FROM u
"""


def rows_for_staff(df: DataFrame, shop: Shop, staff_ids: DataFrame, branch_col: str = "branch_id",
                   warehouse_col: str = "warehouse_id") -> DataFrame:
    """Rows of ``df`` at the site of any of the given staff (column ``staff_id``).

    Branch staff see the rows whose ``branch_col`` is their branch, warehouse
    staff those whose ``warehouse_col`` is their warehouse; staff without a site
    see nothing. This is the data half of site scoping, not an access control.
    """
    who = staff_ids.select("staff_id").distinct().join(shop.staff, "staff_id")
    branches = (who.where(F.col("category").isin("branchEmployee", "branchManager") & F.col("branch_id").isNotNull())
                .select(F.col("branch_id").alias("_site")).distinct())
    warehouses = (who.where(F.col("category").isin("warehouseEmployee", "warehouseManager")
                            & F.col("warehouse_id").isNotNull())
                  .select(F.col("warehouse_id").alias("_site")).distinct())
    keep = F.lit(False)
    out = df
    if branch_col in df.columns:
        out = out.join(branches.withColumn("_b", F.lit(True)), out[branch_col] == branches["_site"], "left") \
            .drop("_site")
        keep = keep | F.coalesce(F.col("_b"), F.lit(False))
    if warehouse_col in df.columns:
        out = out.join(warehouses.withColumn("_w", F.lit(True)), out[warehouse_col] == warehouses["_site"], "left") \
            .drop("_site")
        keep = keep | F.coalesce(F.col("_w"), F.lit(False))
    return out.where(keep).select(*df.columns)
