"""Online shop star: cleaning and raw-table checks.

The raw star is four tables (customers, products, orders, order items) with
copies, bad dates, junk prices and broken links.  ``clean_star`` cleans
parents before children so a dropped parent takes its children with it;
"first" always means stored order, recorded on the scan.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import new_output_dir
from ..functions.dates import parse_iso_date
from ..functions.numbers import parse_decimal, parse_number, truncate_to_int
from ..functions.rules import three_tiers
from ..functions.text import clean_currency, clean_name, strip_ws
from ..operators.changes import update_where
from ..operators.quality import apply_defaults
from ..operators.relational import count_where, duplicate_keys, keep_first, mark_exists, semi_join
from ..sources.tables import POSITION, read_positioned, read_table, write_csv, write_table

CUSTOMERS, PRODUCTS, ORDERS, ITEMS = "shop_customers", "shop_products", "shop_orders", "shop_order_items"
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)
SHOP_AS_OF = dt.date(2025, 1, 1)
ORDER_STATUSES = ("completed", "shipped", "pending", "cancelled", "returned")
# The raw shop feeds guarantee that products, orders and items sharing an id are copies.
SHOP_COPIES_SHARE_IDS = True


@dataclass(frozen=True)
class Star:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame


def raw_star(spark: SparkSession, data_dir: str, positioned: bool = True) -> Star:
    """The four raw tables; with ``positioned`` each row carries its stored position."""
    read = read_positioned if positioned else read_table
    return Star(*(read(spark, data_dir, t) for t in SHOP_TABLES))


def clean_customers(raw: DataFrame) -> DataFrame:
    """First row per id; clean name; drop NULL email; first row per email;
    drop bad signup dates; NULL segment becomes 'Regular'.  Steps run in this
    order, so a bad first copy removes its key."""
    df = keep_first(raw, ["customer_id"])
    df = df.withColumn("name", clean_name(F.col("name"))).where(F.col("email").isNotNull())
    df = keep_first(df, ["email"])
    df = df.withColumn("signup_date", parse_iso_date(F.col("signup_date")))
    df = df.where(F.col("signup_date").isNotNull())
    return df.withColumn("segment", F.coalesce(F.col("segment"), F.lit("Regular"))).drop(POSITION)


def _first_per_id(raw: DataFrame, key: str, copies_share_ids: bool) -> DataFrame:
    """First stored row per id.  When the feed guarantees that rows sharing an
    id are exact copies, any copy is the first, so no position is compared.

    Few rows are copies, so they are dealt out by id before copies are dropped:
    looking for them in each part of the file first would hold nearly all of
    its rows in one task's memory.  A stated number of parts keeps Spark from
    joining small ones to large ones."""
    if copies_share_ids:
        parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return raw.drop(POSITION).repartition(parts, key).dropDuplicates([key])
    return keep_first(raw, [key])


def clean_products(raw: DataFrame, copies_share_ids: bool = False) -> DataFrame:
    """First row per id; trimmed, capitalised category; keep prices that are numbers above 0."""
    df = _first_per_id(raw, "product_id", copies_share_ids)
    df = df.withColumn("category", clean_name(F.col("category")))
    # Compare before rounding: a price of 0.004 is above 0.
    df = df.where(parse_decimal(strip_ws(F.col("price")), 38, 18) > 0)
    # As many whole digits as the check above takes.
    return df.withColumn("price", parse_decimal(strip_ws(F.col("price")), 22, 2)).drop(POSITION)


def clean_orders(raw: DataFrame, customers: DataFrame, as_of: dt.date = SHOP_AS_OF,
                 copies_share_ids: bool = False) -> DataFrame:
    """First row per id; real ``yyyy-MM-dd`` dates up to ``as_of``; a known, non-NULL customer."""
    df = _first_per_id(raw, "order_id", copies_share_ids)
    df = df.withColumn("order_date", parse_iso_date(F.col("order_date")))
    df = df.where(F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(as_of))
                  & F.col("customer_id").isNotNull())
    return semi_join(df.drop(POSITION), customers, "customer_id")


def clean_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame,
                      copies_share_ids: bool = False) -> DataFrame:
    """First row per id; positive quantity and unit price; quantity truncated
    toward zero (0.5 becomes 0 and stays); both parents must exist."""
    df = _first_per_id(raw, "order_item_id", copies_share_ids)
    q = parse_number(F.col("quantity"))
    df = df.where(q.isNotNull() & (q > 0)
                  & F.col("unit_price").isNotNull() & (F.col("unit_price") > 0))
    df = df.withColumn("quantity", truncate_to_int(q)).drop(POSITION)
    df = semi_join(df, orders, "order_id", many=True)
    return semi_join(df, products, "product_id")


def clean_star(raw: Star, as_of: dt.date = SHOP_AS_OF, copies_share_ids: bool = False) -> Star:
    """The cleaned star as lazy plans (parents feed the children's key checks).

    ``copies_share_ids`` states that in products, orders and items rows
    sharing an id are exact copies (customers may re-send an id with other
    values, so they always keep the first stored row)."""
    customers = clean_customers(raw.customers)
    products = clean_products(raw.products, copies_share_ids)
    orders = clean_orders(raw.orders, customers, as_of, copies_share_ids)
    items = clean_order_items(raw.items, orders, products, copies_share_ids)
    return Star(customers, products, orders, items)


def cleaned_star(spark: SparkSession, data_dir: str, as_of: dt.date = SHOP_AS_OF) -> Star:
    return clean_star(raw_star(spark, data_dir), as_of, SHOP_COPIES_SHARE_IDS)


def write_clean_star(spark: SparkSession, raw: Star, out_dir: str, as_of: dt.date = SHOP_AS_OF,
                     copies_share_ids: bool = SHOP_COPIES_SHARE_IDS) -> Star:
    """Clean and write parents first, then clean children against the written
    parents: each table is computed once and the lineage is cut per table."""
    def put(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{out_dir}/{name}"))

    # Customers and products do not depend on each other: write them at the same time.
    with ThreadPoolExecutor(max_workers=2) as pool:
        c = pool.submit(put, clean_customers(raw.customers), "customers")
        p = pool.submit(put, clean_products(raw.products, copies_share_ids), "products")
        customers, products = c.result(), p.result()
    orders = put(clean_orders(raw.orders, customers, as_of, copies_share_ids), "orders")
    items = put(clean_order_items(raw.items, orders, products, copies_share_ids), "order_items")
    return Star(customers, products, orders, items)


def star_counts(raw: Star, cleaned: Star) -> DataFrame:
    """``table_name, rows_before, rows_after`` for the four tables."""
    rows = None
    for name, before, after in zip(SHOP_TABLES, (raw.customers, raw.products, raw.orders, raw.items),
                                   (cleaned.customers, cleaned.products, cleaned.orders, cleaned.items)):
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"))
        row = b.crossJoin(a).select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def clean_star_report(spark: SparkSession, data_dir: str, as_of: dt.date = SHOP_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Clean the raw shop star, write the four cleaned tables and report row counts."""
    out = out_dir or new_output_dir(spark, "clean_star")
    raw = raw_star(spark, data_dir)
    cleaned = write_clean_star(spark, raw, out, as_of)
    return star_counts(raw_star(spark, data_dir, positioned=False), cleaned)


# --- checks on the raw tables -------------------------------------------------

def _orphans(child: DataFrame, parent: DataFrame, key: str, child_name: str, parent_name: str) -> DataFrame:
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    broken = child.select(key).join(parent_keys, key, "left_anti")
    return broken.agg(
        F.lit(child_name).alias("child_table"),
        F.lit(parent_name).alias("parent_table"),
        F.count(F.lit(1)).alias("orphan_rows"),
        (F.count_distinct(key) + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))).cast("long")
        .alias("orphan_keys"),
    ).select("child_table", "parent_table", "orphan_rows",
             F.coalesce("orphan_keys", F.lit(0)).cast("long").alias("orphan_keys"))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links on the raw tables; every repeated child row counts, NULL keys are one key."""
    raw = raw_star(spark, data_dir, positioned=False)
    return (_orphans(raw.orders, raw.customers, "customer_id", ORDERS, CUSTOMERS)
            .unionByName(_orphans(raw.items, raw.orders, "order_id", ITEMS, ORDERS))
            .unionByName(_orphans(raw.items, raw.products, "product_id", ITEMS, PRODUCTS)))


def _rule_rows(table: str, agg_df: DataFrame) -> DataFrame:
    """Turn a one-row frame of rule counts into (table_name, rule_name, violations) rows."""
    cols = agg_df.columns
    return agg_df.unpivot([], cols, "rule_name", "violations").select(
        F.lit(table).alias("table_name"), "rule_name", F.col("violations").cast("long"))


def _row_rules(df: DataFrame, key: str, rules: dict[str, Column] | None = None) -> DataFrame:
    """One row: rows of repeated ids (``pk``) and rows that break each rule, from one pass over the table."""
    rules = rules or {}
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[count_where(c).alias(r) for r, c in rules.items()])
    total = {"pk": F.when(F.col("n") > 1, F.col("n")), **{r: F.col(r) for r in rules}}
    return per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(r) for r, c in total.items()])


def _fk_violations(child: DataFrame, parent: DataFrame, key: str, rule: str) -> DataFrame:
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return (child.select(key).where(F.col(key).isNotNull()).join(keys, key, "left_anti")
            .agg(F.count(F.lit(1)).alias(rule)))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the shop schema's rules on the raw tables, zero counts included.

    pk: every row of a repeated id; not_null_<col>; unique_email: rows whose
    email is also used by another customer id; check_*_positive: value <= 0
    (NULL passes); fk_*: non-NULL keys missing from the parent.
    """
    raw = raw_star(spark, data_dir, positioned=False)
    c, p, o, i = raw.customers, raw.products, raw.orders, raw.items

    needed = {f"not_null_{x}": F.col(x).isNull() for x in ("name", "email", "signup_date", "segment")}
    email_owners = (c.where(F.col("email").isNotNull()).groupBy("email")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("ids")))
    unique_email = email_owners.agg(
        F.coalesce(F.sum(F.when(F.col("ids") > 1, F.col("n"))), F.lit(0)).cast("long").alias("unique_email"))
    customers = _row_rules(c, "customer_id", needed).crossJoin(unique_email)

    products = _row_rules(p, "product_id")

    orders = (_row_rules(o, "order_id", {"not_null_customer_id": F.col("customer_id").isNull()})
              .crossJoin(_fk_violations(o, c, "customer_id", "fk_customer")))

    item_rules = {"not_null_quantity": F.col("quantity").isNull(), "not_null_unit_price": F.col("unit_price").isNull(),
                  "check_quantity_positive": F.col("quantity") <= 0, "check_unit_price_positive": F.col("unit_price") <= 0}
    items = (_row_rules(i, "order_item_id", item_rules)
             .crossJoin(_fk_violations(i, o, "order_id", "fk_order"))
             .crossJoin(_fk_violations(i, p, "product_id", "fk_product")))

    return (_rule_rows(CUSTOMERS, customers).unionByName(_rule_rows(PRODUCTS, products))
            .unionByName(_rule_rows(ORDERS, orders)).unionByName(_rule_rows(ITEMS, items)))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders (exact copies once) counted by exact status in one row."""
    o = read_table(spark, data_dir, ORDERS).dropDuplicates()
    return o.agg(F.count(F.lit(1)).alias("total_orders"),
                 *[count_where(F.col("status") == s).alias(s) for s in ORDER_STATUSES])


def price_tiers(spark: SparkSession, data_dir: str, lo: float = 50, hi: float = 300) -> DataFrame:
    """Each raw product (exact copies once) with its parsed price and tier.

    Below ``lo`` Budget, ``lo``..``hi`` inclusive Mid-Range, otherwise
    Premium (unparseable prices included).
    """
    p = read_table(spark, data_dir, PRODUCTS).dropDuplicates()
    text = strip_ws(F.col("price"))
    tier = three_tiers(parse_decimal(text, 38, 18), lo, hi)
    return p.select("product_id", parse_decimal(text, 12, 2).alias("price"), tier.alias("tier"))


def completed_orders_lines(spark: SparkSession, data_dir: str, factor: str = "1.18") -> DataFrame:
    """Raw items of orders whose status is exactly 'completed' and that have a
    customer, with ``taxed_price = unit_price x factor`` rounded half-up."""
    orders = (read_table(spark, data_dir, ORDERS)
              .where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id").dropDuplicates())
    items = read_table(spark, data_dir, ITEMS)
    taxed = F.round(F.col("unit_price") * F.lit(factor).cast("decimal(4,2)"), 2).cast("decimal(14,2)")
    return items.join(orders, "order_id").select(
        "order_item_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
        taxed.alias("taxed_price"))


def completed_orders_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export completed order lines with a customer to CSV and Parquet (one plan, two sinks)."""
    out = out_dir or new_output_dir(spark, "completed_orders")
    lines = completed_orders_lines(spark, data_dir)
    pq_path = write_table(lines, f"{out}/parquet")
    written = spark.read.parquet(pq_path)
    write_csv(written, f"{out}/csv")
    return written


def export_complete_rows(spark: SparkSession, data_dir: str, required=("customer_id", "name", "email"),
                         out_dir: str | None = None) -> DataFrame:
    """Customers with all required fields, written as CSV with a header."""
    out = out_dir or new_output_dir(spark, "complete_customers")
    kept = read_table(spark, data_dir, CUSTOMERS).na.drop(how="any", subset=list(required))
    write_csv(kept, f"{out}/csv")
    return kept


# --- guarded changes to the cleaned tables ----------------------------------------

def validated_append(target: DataFrame, batch: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append a batch of orders, rejecting unknown customers and repeated order ids.

    Returns ``(new_orders, results)``; results hold one row per distinct batch
    row with ``accepted`` and ``reason`` ('unknown_customer' first, then
    'duplicate_order_id' for an id already in the target or on another
    distinct batch row)."""
    b = batch.dropDuplicates()
    b = mark_exists(b, customers, "customer_id", "_known")
    b = mark_exists(b, target, "order_id", "_in_target", many=True)
    repeats = b.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    b = b.join(repeats, "order_id")
    reason = (F.when(F.col("customer_id").isNull() | ~F.col("_known"), F.lit("unknown_customer"))
              .when(F.col("_in_target") | (F.col("_rows") > 1), F.lit("duplicate_order_id")))
    results = b.select("order_id", "customer_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    accepted = b.where(reason.isNull()).withColumn("order_date", parse_iso_date(F.col("order_date")))
    return target.unionByName(accepted.select(*target.columns)), results


def apply_order_batch(products: DataFrame, orders: DataFrame, items: DataFrame, customers: DataFrame,
                      new_orders: DataFrame, new_items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Add orders and items and take the units from ``products.stock_qty``, all or nothing.

    Returns ``(products, orders, items, violations)``.  When any rule is
    broken (unknown customer, repeated order or item id, text that is no order
    date, unknown order or product, quantity or price not above 0, stock below
    0) the three tables come back unchanged and ``violations`` lists every
    broken rule.  Rows sent twice without a difference count once."""
    new_orders, new_items = new_orders.dropDuplicates(), new_items.dropDuplicates()
    v_orders = validated_append(orders, new_orders, customers)[1].where(~F.col("accepted")).select(
        F.lit("order").alias("entity"), F.col("order_id").cast("string").alias("entity_id"),
        F.col("reason").alias("rule"))
    v_dates = new_orders.where(parse_iso_date(F.col("order_date")).isNull()).select(
        F.lit("order").alias("entity"), F.col("order_id").cast("string").alias("entity_id"),
        F.lit("bad_order_date").alias("rule"))
    batch_order_ids = new_orders.select("order_id").distinct()
    items_known = mark_exists(mark_exists(new_items, batch_order_ids, "order_id", "_order_ok", many=True),
                              products, "product_id", "_product_ok")
    items_known = mark_exists(items_known, items, "order_item_id", "_stored_item", many=True)
    items_known = mark_exists(items_known, duplicate_keys(new_items, ["order_item_id"]), "order_item_id", "_twice")
    item_rules = {
        "unknown_order": ~F.col("_order_ok"), "unknown_product": ~F.col("_product_ok"),
        "duplicate_item_id": F.col("_stored_item") | F.col("_twice"),
        "quantity_not_positive": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        "unit_price_not_positive": F.coalesce(F.col("unit_price") <= 0, F.lit(True)),
    }
    v_items = None
    for rule, cond in item_rules.items():
        part = items_known.where(cond).select(F.lit("item").alias("entity"),
                                              F.col("order_item_id").cast("string").alias("entity_id"),
                                              F.lit(rule).alias("rule"))
        v_items = part if v_items is None else v_items.unionByName(part)
    demand = new_items.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    stock = products.join(demand, "product_id", "left").withColumn(
        "_left", F.col("stock_qty") - F.coalesce(F.col("_units"), F.lit(0)))
    v_stock = stock.where(F.col("_left") < 0).select(
        F.lit("product").alias("entity"), F.col("product_id").cast("string").alias("entity_id"),
        F.lit("stock_below_zero").alias("rule"))
    # Reliable checkpoint: the violations are decided once, then returned as found.
    violations = v_orders.unionByName(v_dates).unionByName(v_items).unionByName(v_stock).checkpoint(eager=True)
    if violations.limit(1).count() > 0:
        return products, orders, items, violations
    new_products = stock.withColumn("stock_qty", F.col("_left").cast(products.schema["stock_qty"].dataType)) \
        .select(*products.columns)
    added = new_orders.withColumn("order_date", parse_iso_date(F.col("order_date")))
    return (new_products, orders.unionByName(added.select(*orders.columns)),
            items.unionByName(new_items.select(*items.columns)), violations)


def write_order_batch(products: DataFrame, orders: DataFrame, items: DataFrame, customers: DataFrame,
                      new_orders: DataFrame, new_items: DataFrame, out_dir: str) -> DataFrame:
    """Apply a batch, write the tables that follow to ``out_dir`` (``products``, ``orders``, ``order_items``)
    and return its violations.  A batch with violations isn't applied, and nothing is written."""
    *tables, violations = apply_order_batch(products, orders, items, customers, new_orders, new_items)
    if tables[1] is not orders:
        for table, name in zip(tables, ("products", "orders", "order_items")):
            write_table(table, f"{out_dir}/{name}")
    return violations


def erase_inactive_customers(customers: DataFrame, orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Blank name and email of customers who neither signed up nor ordered from ``start`` to ``end``, both included.

    Any order counts, whatever its status; text that is no real date shows no activity.  ``erased`` marks the
    rows blanked, so applying the rule to its own result changes nothing."""
    def active(df: DataFrame, day: str) -> DataFrame:
        return df.where(parse_iso_date(F.col(day)).between(F.lit(start), F.lit(end))).select("customer_id")

    seen = active(orders, "order_date").unionByName(active(customers, "signup_date"))
    marked = mark_exists(apply_defaults(customers, {"erased": False}), seen, "customer_id", "_active")
    blank = F.lit(None).cast("string")
    return update_where(marked, ~F.col("_active"), {"name": blank, "email": blank, "erased": F.lit(True)}).drop("_active")


def erase_inactive_customers_job(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 1, 1),
                                 end: dt.date = SHOP_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the customer table that follows from the retention rule to a new folder and return it."""
    raw = raw_star(spark, data_dir, positioned=False)
    out = out_dir or new_output_dir(spark, "retained_customers")
    return spark.read.parquet(write_table(erase_inactive_customers(raw.customers, raw.orders, start, end), out))


def clean_listings(listings: DataFrame, defaults: dict, price_col: str = "final_price",
                   count_col: str = "ratings_count") -> DataFrame:
    """Fill missing fields with ``defaults`` (by column), parse the price text (quotes, rupee sign and commas
    removed; junk becomes NULL), drop repeated rows and add
    ``total_amount = price x ratings count`` rounded to 2 places."""
    fill = {k: v for k, v in defaults.items() if k in listings.columns}
    df = listings.na.fill(fill) if fill else listings
    df = df.withColumn(price_col, clean_currency(F.col(price_col).cast("string")))
    df = df.dropDuplicates()
    return df.withColumn("total_amount", F.round(F.col(price_col) * F.col(count_col), 2))
