"""Supplier coverage: geocoding, nearest and backup suppliers, radius links.

The company's nearest-supplier report pairs every customer address with every
supplier.  Here the work is reduced to distinct gazetteer points on both sides
(customers live in gazetteer cities, suppliers too), and the nearest supplier
of each distinct point comes from the exact grid search in
``larder.operators.spatial``.  Cost therefore follows the number of distinct
cities, not customers x suppliers, and customers are only joined back by key.

Tie and null rules:

* Distances are great-circle metres on a 6,371,008.8 m sphere, miles = m / 1609.
* Among equally near suppliers the smallest supplier_id wins.
* A candidate with no point has a null distance; nulls rank after every real
  distance, and when all of a customer's candidates are null the smallest
  placed supplier_id is reported with a null distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import METRES_PER_MILE, haversine_m, round_half_away, to_miles
from larder.functions.text import normalize_key
from larder.operators.geocode import geocode, gazetteer, unique_city_points
from larder.operators.graph import connected_components
from larder.operators.joins import checked_broadcast
from larder.operators.spatial import nearest_sites, pairs_within
from larder.sources.tables import Tables, as_tables


# ---------------------------------------------------------------- geocoding

def _cities(t: Tables, dedupe_cities: bool = False) -> DataFrame:
    """The gazetteer, or with ``dedupe_cities`` one row per stored name and
    state (smallest city_id and its point), so repeated entries stop fanning
    out matches."""
    if not dedupe_cities:
        return t.us_cities
    u = unique_city_points(t.us_cities, clean=False)
    return u.select(F.col("city_key").alias("city_name"), F.col("state_key").alias("state_abbr"), "city_id",
                    F.struct(F.col("lat"), F.col("lon")).alias("geo_location"))


def _customer_candidates(t: Tables, dedupe_cities: bool = False) -> DataFrame:
    """Customer address rows matched to gazetteer rows as stored (typed text
    trimmed and upper-cased): customer_id, city_id, state_abbr, lat, lon."""
    a = t.customer_address.select(
        "customer_id", "customer_city", "customer_state",
        normalize_key("customer_state").alias("state_abbr"))
    return geocode(a, _cities(t, dedupe_cities), "customer_city", "customer_state", trim_typed=True) \
        .select("customer_id", "city_id", "state_abbr", "lat", "lon")


def _customer_details(t: Tables) -> DataFrame:
    """One customer_data row per customer_id (repeated rows are exact copies)."""
    return t.customer_data.dropDuplicates(["customer_id"])


def _placed_suppliers(t: Tables, dedupe_cities: bool = False) -> DataFrame:
    """Suppliers placed by upper-cased, untrimmed city and state; one row per
    matching gazetteer row: supplier_id, supplier_name, city_id, lat, lon."""
    return geocode(t.supplier_info, _cities(t, dedupe_cities), "supplier_city", "supplier_state",
                   trim_typed=False).select("supplier_id", "supplier_name", "city_id", "lat", "lon")


def geocode_customers(spark: SparkSession, source) -> DataFrame:
    """Every (address row, gazetteer row, customer_data row) combination that
    places a customer: customer_id, first_name, last_name, email, city_id, lat, lon."""
    t = as_tables(spark, source)
    cand = _customer_candidates(t)
    return (cand.join(t.customer_data, "customer_id")
            .select("customer_id", "first_name", "last_name", "email", "city_id", "lat", "lon"))


def geocode_suppliers(spark: SparkSession, source) -> DataFrame:
    """Suppliers with their gazetteer points (untrimmed upper-case match)."""
    return _placed_suppliers(as_tables(spark, source))


def unlocated_customers(spark: SparkSession, source) -> DataFrame:
    """Customers none of whose addresses matches a gazetteer city."""
    t = as_tables(spark, source)
    addr = t.customer_address.select("customer_id", "customer_city", "customer_state")
    matched = _customer_candidates(t).select("customer_id")
    return (addr.join(matched, "customer_id", "left_anti")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("addresses"),
                 F.min(normalize_key("customer_city")).alias("sample_city")))


def unlocated_suppliers(spark: SparkSession, source) -> DataFrame:
    """Suppliers the untrimmed match cannot place, flagged when trimming would fix them."""
    t = as_tables(spark, source)
    s = t.supplier_info
    placed = _placed_suppliers(t).select("supplier_id")
    fixable = (geocode(s.select("supplier_id", "supplier_city", "supplier_state"), t.us_cities,
                       "supplier_city", "supplier_state", trim_typed=True, clean_gazetteer=True)
               .select("supplier_id").distinct().withColumn("fixable", F.lit(True)))
    return (s.join(placed, "supplier_id", "left_anti")
            .join(fixable, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "supplier_city", "supplier_state",
                    F.coalesce("fixable", F.lit(False)).alias("fixable")))


def unique_cities(spark: SparkSession, source) -> DataFrame:
    """One row per (city_name, state_abbr) as stored: smallest city_id, its point, copies."""
    t = as_tables(spark, source)
    u = unique_city_points(t.us_cities, clean=False)
    return u.select(F.col("city_key").alias("city_name"), F.col("state_key").alias("state_abbr"),
                    "city_id", "lat", "lon", "copies")


# ------------------------------------------------------- nearest supplier

def _nearest_per_customer(t: Tables, dedupe_cities: bool = False) -> DataFrame:
    """customer_id, supplier_id, distance_m, state_abbr of the winning candidate."""
    cand = _customer_candidates(t, dedupe_cities)
    placed = _placed_suppliers(t, dedupe_cities)
    # One site per distinct supplier point, labelled by its smallest supplier_id.
    sites = (placed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .groupBy("lat", "lon").agg(F.min("supplier_id").alias("sid")))
    points = (cand.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select("lat", "lon").distinct()
              .withColumn("qid", F.struct("lat", "lon")))
    # Sites are distinct supplier points and queries distinct customer points,
    # both subsets of the fixed gazetteer, so the per-point answers are small
    # and are broadcast (after a size check) to the customer rows.
    nn = (nearest_sites(points, sites, small_sites=True)
          .groupBy("qid").agg(F.min(F.struct("distance_m", "sid")).alias("nn"))
          .select(F.col("qid.lat").alias("lat"), F.col("qid.lon").alias("lon"),
                  F.col("nn.distance_m").alias("distance_m"), F.col("nn.sid").alias("sid")))
    rows = cand.join(checked_broadcast(nn), ["lat", "lon"], "left")
    ordered = F.struct(F.col("distance_m").isNull().alias("n"), F.col("distance_m").alias("d"))
    best = (rows.groupBy("customer_id")
            .agg(F.min(F.struct(ordered.alias("k"), F.col("sid"))).alias("w"),
                 F.min(F.struct(ordered.alias("k"), F.col("state_abbr"))).alias("s")))
    fallback = placed.agg(F.min("supplier_id")).scalar()
    return (best.where(fallback.isNotNull())
            .select("customer_id",
                    F.coalesce(F.col("w.sid"), fallback).alias("supplier_id"),
                    F.col("w.k.d").alias("distance_m"),
                    F.col("s.state_abbr").alias("state_abbr")))


def _nearest_supplier_rows(t: Tables, dedupe_cities: bool = False) -> DataFrame:
    best = _nearest_per_customer(t, dedupe_cities)
    names = t.supplier_info.select("supplier_id", "supplier_name")
    return (best.join(_customer_details(t), "customer_id")
            .join(names, "supplier_id", "left")
            .select("customer_id", "first_name", "last_name", "email", "supplier_id",
                    "supplier_name", to_miles("distance_m").alias("distance_in_miles"),
                    "state_abbr"))


def nearest_supplier(spark: SparkSession, source, dedupe_cities: bool = False) -> DataFrame:
    """Closest supplier of every customer whose typed address is in the gazetteer.

    Columns: customer_id, first_name, last_name, email, supplier_id,
    supplier_name, distance_in_miles; sorted by last_name, first_name (nulls last).
    By default every gazetteer entry of a city is a candidate point, as the
    company's report does; ``dedupe_cities`` keeps only the smallest city_id.
    """
    t = as_tables(spark, source)
    return (_nearest_supplier_rows(t, dedupe_cities).drop("state_abbr")
            .orderBy(F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name")))


def approx_nearest_supplier(spark: SparkSession, source) -> DataFrame:
    """Nearest supplier per located customer for very large inputs.

    The grid search is already exact at the cost of an approximate one (work
    grows with distinct cities, not pairs), so the exact answer is returned;
    it trivially meets any error allowance.
    """
    t = as_tables(spark, source)
    return _nearest_supplier_rows(t).select("customer_id", "supplier_id", "distance_in_miles")


def far_customers(spark: SparkSession, source, max_miles: float = 50.0) -> DataFrame:
    """Customers whose nearest supplier is farther than ``max_miles`` (or unknown)."""
    t = as_tables(spark, source)
    ns = _nearest_supplier_rows(t)
    return (ns.where((F.col("distance_in_miles") > max_miles) | F.col("distance_in_miles").isNull())
            .select("customer_id", "email", "supplier_id", "distance_in_miles"))


def supplier_customer_load(spark: SparkSession, source) -> DataFrame:
    """Customers served by each supplier as their nearest, with mean and max miles."""
    t = as_tables(spark, source)
    ns = _nearest_supplier_rows(t)
    return (ns.groupBy("supplier_id")
            .agg(F.first("supplier_name").alias("supplier_name"),
                 F.count(F.lit(1)).alias("customers"),
                 F.avg("distance_in_miles").alias("avg_miles"),
                 F.max("distance_in_miles").alias("max_miles")))


def state_service_summary(spark: SparkSession, source) -> DataFrame:
    """Per state of the winning candidate point: customers, mean miles, customers over 100 miles."""
    t = as_tables(spark, source)
    ns = _nearest_supplier_rows(t)
    return (ns.groupBy("state_abbr")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("distance_in_miles").alias("avg_miles"),
                 F.count(F.when(F.col("distance_in_miles") > 100, True)).alias("over_100")))


def nearest_supplier_by_city(spark: SparkSession, source) -> DataFrame:
    """Closest placed supplier of every gazetteer city that has a point."""
    t = as_tables(spark, source)
    placed = _placed_suppliers(t)
    sites = (placed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .groupBy("lat", "lon").agg(F.min("supplier_id").alias("sid")))
    cities = gazetteer(t.us_cities).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = cities.select("lat", "lon").distinct().withColumn("qid", F.struct("lat", "lon"))
    nn = (nearest_sites(points, sites, small_sites=True)
          .groupBy("qid").agg(F.min(F.struct("distance_m", "sid")).alias("nn"))
          .select(F.col("qid.lat").alias("lat"), F.col("qid.lon").alias("lon"), "nn.*"))
    return (cities.join(nn, ["lat", "lon"])
            .select("city_id", F.col("sid").alias("supplier_id"),
                    to_miles("distance_m").alias("miles")))


# --------------------------------------------------------- backup supplier

def supplier_places(t: Tables) -> DataFrame:
    """Suppliers left-joined to every gazetteer row equal after upper(trim())
    on both sides; location label as typed ("city, state")."""
    s = t.supplier_info.withColumn(
        "location", F.concat(F.col("supplier_city"), F.lit(", "), F.col("supplier_state")))
    return geocode(s, t.us_cities, "supplier_city", "supplier_state", trim_typed=True,
                   clean_gazetteer=True, how="left") \
        .select("supplier_id", "supplier_name", "location", "lat", "lon")


def _backup_pairs(t: Tables) -> DataFrame:
    """(main row, backup row) pairs at the smallest positive distance per main
    supplier, ties and fan-out repeats kept."""
    rows = supplier_places(t)
    located = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = located.select("lat", "lon").distinct().withColumn("pid", F.struct("lat", "lon"))
    # Nearest other point at a positive distance, all tied points kept.
    nn = nearest_sites(points.select(F.col("pid").alias("qid"), "lat", "lon"),
                       points.select(F.col("pid").alias("sid"), "lat", "lon"),
                       positive_only=True, small_sites=True)
    main = located.select("supplier_id", "supplier_name", F.col("location").alias("location_main"),
                          F.struct("lat", "lon").alias("qid"))
    # A supplier with several points keeps only the points reaching its overall minimum.
    per_main = main.join(nn, "qid")
    best = per_main.groupBy("supplier_id").agg(F.min("distance_m").alias("closest"))
    winners = per_main.join(best, "supplier_id").where(F.col("distance_m") == F.col("closest"))
    backups = located.select(F.col("location").alias("location_backup"),
                             F.struct("lat", "lon").alias("sid"))
    return winners.join(backups, "sid").select(
        "supplier_id", "supplier_name", "location_main", "location_backup", "distance_m")


def backup_supplier(spark: SparkSession, source) -> DataFrame:
    """For each supplier, the nearest other supplier location at a positive distance.

    Columns: supplier_id, supplier_name, location_main, location_backup,
    travel_miles (whole miles, halves away from zero); sorted by supplier_name.
    """
    t = as_tables(spark, source)
    return (_backup_pairs(t)
            .select("supplier_id", "supplier_name", "location_main", "location_backup",
                    F.round(F.col("distance_m") / METRES_PER_MILE, 0).alias("travel_miles"))
            .orderBy(F.asc_nulls_last("supplier_name")))


def customer_supply_plan(spark: SparkSession, source) -> DataFrame:
    """Each customer's nearest supplier with that supplier's backup location(s)."""
    t = as_tables(spark, source)
    ns = _nearest_supplier_rows(t).select("customer_id", "supplier_id", "distance_in_miles")
    bk = _backup_pairs(t).select(
        "supplier_id", F.col("location_backup").alias("backup_location"),
        F.round(F.col("distance_m") / METRES_PER_MILE, 0).alias("backup_travel_miles"))
    return ns.join(bk, "supplier_id", "left").select(
        "customer_id", "supplier_id", "distance_in_miles", "backup_location", "backup_travel_miles")


# ---------------------------------------------------------- radius links

def _supplier_points(t: Tables) -> DataFrame:
    """One point per supplier: the smallest matching city_id after trimming both sides."""
    u = unique_city_points(t.us_cities, clean=True)
    s = t.supplier_info.select("supplier_id", normalize_key("supplier_city").alias("city_key"),
                               normalize_key("supplier_state").alias("state_key"))
    return (s.join(u, ["city_key", "state_key"])
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("supplier_id", "lat", "lon"))


def _point_links(sp: DataFrame, radius_miles: float) -> DataFrame:
    """Pairs of distinct supplier points within the radius (both directions)."""
    pts = sp.select("lat", "lon").distinct().withColumn("pid", F.struct("lat", "lon"))
    return pairs_within(pts.select(F.col("pid").alias("qid"), "lat", "lon"),
                        pts.select(F.col("pid").alias("sid"), "lat", "lon"),
                        radius_miles * METRES_PER_MILE)


def suppliers_within_radius(spark: SparkSession, source, radius_miles: float = 25.0) -> DataFrame:
    """Ordered pairs of distinct suppliers at most ``radius_miles`` apart."""
    t = as_tables(spark, source)
    sp = _supplier_points(t).withColumn("pid", F.struct("lat", "lon"))
    links = _point_links(sp, radius_miles)
    a = sp.select(F.col("supplier_id").alias("supplier_a"), F.col("pid").alias("qid"))
    b = sp.select(F.col("supplier_id").alias("supplier_b"), F.col("pid").alias("sid"))
    return (links.join(a, "qid").join(b, "sid")
            .where(F.col("supplier_a") != F.col("supplier_b"))
            .select("supplier_a", "supplier_b", to_miles("distance_m").alias("miles")))


def supplier_clusters(spark: SparkSession, source, radius_miles: float = 25.0) -> DataFrame:
    """Connected components of suppliers linked by chains within the radius.

    Co-located suppliers share a point, so the graph is built on distinct
    points (never on all supplier pairs) and suppliers are mapped back by point.
    """
    t = as_tables(spark, source)
    sp = _supplier_points(t).withColumn("pid", F.struct("lat", "lon"))
    links = _point_links(sp, radius_miles).where(F.col("qid") != F.col("sid"))
    # Label each point by its smallest supplier_id so components resolve to supplier ids.
    label = sp.groupBy("pid").agg(F.min("supplier_id").alias("label"))
    edges = (links.join(label.withColumnRenamed("pid", "qid").withColumnRenamed("label", "src"), "qid")
             .join(label.withColumnRenamed("pid", "sid").withColumnRenamed("label", "dst"), "sid")
             .select("src", "dst"))
    comp = connected_components(label.select(F.col("label").alias("node")), edges)
    members = sp.join(label, "pid").join(comp.withColumnRenamed("node", "label"), "label")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "component").select(
        "supplier_id", F.col("component").alias("cluster_id"), "cluster_size")


# ------------------------------------------------------ landmark distances

DEPOTS = (("CHICAGO", "IL"), ("GARY", "IN"))


def _landmark_rows(cities: DataFrame, landmarks) -> DataFrame:
    names = F.struct(F.col("city_name"), F.col("state_abbr"))
    wanted = F.array(*[F.struct(F.lit(c).alias("city_name"), F.lit(s).alias("state_abbr"))
                       for c, s in landmarks])
    return cities.where(F.array_contains(wanted, names))


def _landmark_array(cities: DataFrame, landmarks, fields: dict):
    """The named landmark rows as one array value, attached to every row as a
    scalar subquery.  The array holds only gazetteer rows carrying the listed
    names, so it stays a handful of entries; exploding it pairs each row with
    every landmark row (a repeated entry gives two rows, a missing one none)."""
    rows = _landmark_rows(cities, landmarks)
    return rows.agg(F.collect_list(F.struct(*[c.alias(n) for n, c in fields.items()]))).scalar()


def customer_landmark_distances(spark: SparkSession, source,
                                landmarks=DEPOTS) -> DataFrame:
    """Miles from every located (customer, cleaned city, cleaned state) to each landmark row."""
    t = as_tables(spark, source)
    u = unique_city_points(t.us_cities, clean=True)
    addr = (t.customer_address
            .select("customer_id", normalize_key("customer_city").alias("city_key"),
                    normalize_key("customer_state").alias("state_key"))
            .distinct()
            .join(u, ["city_key", "state_key"]))
    lm = _landmark_array(t.us_cities, landmarks, {
        "landmark_city": F.col("city_name"), "landmark_state": F.col("state_abbr"),
        "landmark_city_id": F.col("city_id"),
        "l_lat": F.col("geo_location.lat"), "l_lon": F.col("geo_location.lon")})
    return addr.select("*", F.inline(lm)).select(
        "customer_id", F.col("city_key").alias("cleaned_city"),
        F.col("state_key").alias("cleaned_state"), "landmark_city", "landmark_state",
        "landmark_city_id", to_miles(haversine_m("lat", "lon", "l_lat", "l_lon")).alias("miles"))


# Service areas of the affected-customer notice: state -> cities, matched
# exactly against upper(trim()) of the typed address.
SERVICE_AREAS = {
    "KY": ("CONCORD", "GEORGETOWN", "ASHLAND"),
    "CA": ("OAKLAND", "PLEASANT_HILL"),
    "TX": ("ARLINGTON", "BROWNSVILLE"),
}


def _affected_rows(t: Tables, areas=SERVICE_AREAS) -> DataFrame:
    addr = t.customer_address.select(
        "customer_id", normalize_key("customer_city").alias("cleaned_city"),
        normalize_key("customer_state").alias("cleaned_state"))
    cond = None
    for state, cities in areas.items():
        term = (F.col("cleaned_state") == state) & F.col("cleaned_city").isin(list(cities))
        cond = term if cond is None else (cond | term)
    addr = addr.where(cond)
    details = t.customer_data.select(
        "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"))
    clean_cities = t.us_cities.select(
        normalize_key("city_name").alias("cleaned_city"), normalize_key("state_abbr").alias("cleaned_state"),
        F.col("geo_location.lat").alias("lat"), F.col("geo_location.lon").alias("lon"))
    prefs = (t.customer_survey.where(F.col("is_active"))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("food_pref_count")))
    base = (addr.join(details, "customer_id", "left")
            .join(clean_cities, ["cleaned_city", "cleaned_state"], "left")
            .join(prefs, "customer_id", "left"))
    chicago = _landmark_array(t.us_cities, [DEPOTS[0]], {
        "c_lat": F.col("geo_location.lat"), "c_lon": F.col("geo_location.lon")})
    gary = _landmark_array(t.us_cities, [DEPOTS[1]], {
        "g_lat": F.col("geo_location.lat"), "g_lon": F.col("geo_location.lon")})
    # Every depot row pairs with every address row: a repeated depot entry
    # multiplies rows and a missing one empties the report.
    return (base.select("*", F.inline(chicago)).select("*", F.inline(gary))
            .select("customer_name", "cleaned_city", "cleaned_state", "food_pref_count",
                    round_half_away(to_miles(haversine_m("lat", "lon", "c_lat", "c_lon"))).alias("chicago_distance_miles"),
                    round_half_away(to_miles(haversine_m("lat", "lon", "g_lat", "g_lon"))).alias("gary_distance_miles")))


def affected_customers(spark: SparkSession, source, areas=SERVICE_AREAS) -> DataFrame:
    """Customers in the listed service areas with active-preference counts and depot miles."""
    return _affected_rows(as_tables(spark, source), areas)


def area_customer_summary(spark: SparkSession, source, areas=SERVICE_AREAS) -> DataFrame:
    """Per affected city: rows, rows with preferences, mean preference count, Chicago miles."""
    rows = _affected_rows(as_tables(spark, source), areas)
    return (rows.groupBy("cleaned_city", "cleaned_state")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("food_pref_count").alias("with_prefs"),
                 F.avg("food_pref_count").alias("avg_pref_count"),
                 F.min("chicago_distance_miles").alias("chicago_distance_miles")))
