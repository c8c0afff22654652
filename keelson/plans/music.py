"""Music-store reports over customers, invoices, invoice lines and tracks.

Text compares exactly and a NULL group key is a group.  Where a report
needs only per-customer or per-invoice figures, lines and invoices are
aggregated before they are joined to the wider tables, so the big joins
move one row per key instead of one per line.  Single-winner reports use a
map-side top-k (``orderBy().limit()``); a winner's key is joined back by
broadcast because it is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.overlap import most_alike
from keelson.operators.ranking import first_per_group, rank_filter
from keelson.session import prepare
from keelson.sources.tables import read_table


class Store:
    """The store tables, read lazily with only the columns a report uses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        prepare(spark)
        self.spark, self.dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        table = {"employees": "music_employees", "customers": "music_customers",
                 "tracks": "music_tracks", "invoices": "music_invoices",
                 "lines": "music_invoice_lines"}[name]
        return read_table(self.spark, self.dir, table)


def music_senior_employee(employees: DataFrame) -> DataFrame:
    """The employee with the greatest ``levels`` compared as text."""
    return (employees.orderBy(F.col("levels").desc_nulls_last(), F.col("employee_id"))
            .limit(1).select("title", "last_name", "first_name"))


def music_invoices_by_country(invoices: DataFrame) -> DataFrame:
    """Invoice count per billing country, most first."""
    return (invoices.groupBy("billing_country").agg(F.count(F.lit(1)).alias("c"))
            .orderBy(F.col("c").desc()).select("c", "billing_country"))


def music_top_totals(invoices: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest distinct invoice totals."""
    return invoices.select("total").distinct().orderBy(F.col("total").desc_nulls_last()).limit(k)


def music_best_city(invoices: DataFrame) -> DataFrame:
    """The billing city with the highest revenue."""
    per_city = invoices.groupBy("billing_city").agg(F.sum("total").alias("InvoiceTotal"))
    return per_city.orderBy(F.col("InvoiceTotal").desc_nulls_last(),
                            F.col("billing_city").asc_nulls_last()).limit(1)


def music_best_customer(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """The customer who spent the most across invoices."""
    spend = invoices.groupBy("customer_id").agg(F.sum("total").alias("total_spending"))
    joined = spend.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
    return (joined.orderBy(F.col("total_spending").desc_nulls_last(), F.col("customer_id"))
            .limit(1).select("customer_id", "first_name", "last_name", "total_spending"))


def _genre_invoices(invoices: DataFrame, lines: DataFrame, tracks: DataFrame, genre: str) -> DataFrame:
    genre_tracks = tracks.where(F.col("genre_name") == genre).select("track_id")
    hit_lines = lines.select("invoice_id", "track_id").join(genre_tracks, "track_id", "left_semi")
    return invoices.select("invoice_id", "customer_id").join(hit_lines, "invoice_id", "left_semi")


def music_genre_listeners(customers: DataFrame, invoices: DataFrame, lines: DataFrame,
                          tracks: DataFrame, genre: str = "Rock") -> DataFrame:
    """Distinct customers who bought any track of ``genre``, by email."""
    buyers = _genre_invoices(invoices, lines, tracks, genre).select("customer_id")
    return (customers.join(buyers, "customer_id", "left_semi")
            .select("email", "first_name", "last_name").distinct().orderBy("email"))


def music_genre_listeners_named(customers: DataFrame, invoices: DataFrame, lines: DataFrame,
                                tracks: DataFrame, genre: str = "Rock") -> DataFrame:
    """The same buyers through the full inner-join chain, with the genre name."""
    t = tracks.where(F.col("genre_name") == genre).select("track_id", "genre_name")
    chain = (customers.select("customer_id", "email", "first_name", "last_name")
             .join(invoices.select("invoice_id", "customer_id"), "customer_id")
             .join(lines.select("invoice_id", "track_id"), "invoice_id")
             .join(t, "track_id"))
    return chain.select(F.col("email").alias("Email"), F.col("first_name").alias("FirstName"),
                        F.col("last_name").alias("LastName"),
                        F.col("genre_name").alias("Name")).distinct()


def music_top_genre_artists(tracks: DataFrame, genre: str = "Rock", k: int = 10) -> DataFrame:
    """The ``k`` artists with the most catalogue tracks in ``genre``."""
    per_artist = (tracks.where(F.col("genre_name") == genre)
                  .groupBy("artist_id").agg(F.min("artist_name").alias("name"),
                                            F.count(F.lit(1)).alias("number_of_songs")))
    return per_artist.orderBy(F.col("number_of_songs").desc(),
                              F.col("artist_id").asc_nulls_last()).limit(k)


def music_long_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks strictly longer than the mean length, longest first."""
    mean = tracks.agg(F.avg("milliseconds").alias("_avg"))
    return (tracks.select("name", "milliseconds").crossJoin(F.broadcast(mean))
            .where(F.col("milliseconds") > F.col("_avg"))
            .orderBy(F.col("milliseconds").desc()).select("name", "milliseconds"))


def music_top_artist_spend(customers: DataFrame, invoices: DataFrame, lines: DataFrame,
                           tracks: DataFrame) -> DataFrame:
    """Each customer's spend on the single best-selling artist."""
    value = (F.col("unit_price") * F.col("quantity"))
    l = lines.select("invoice_id", "track_id", value.alias("v"))
    by_artist = (l.join(tracks.select("track_id", "artist_id"), "track_id")
                 .groupBy("artist_id").agg(F.sum("v").alias("_s")))
    best = by_artist.orderBy(F.col("_s").desc_nulls_last(),
                             F.col("artist_id").asc_nulls_last()).limit(1)
    best_tracks = (tracks.select("track_id", "artist_id", "artist_name")
                   .join(F.broadcast(best.select("artist_id")), "artist_id"))
    # Some tracks spell the artist differently or leave the name out.
    names = best_tracks.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    per_invoice = (l.join(best_tracks.select("track_id", "artist_id"), "track_id")
                   .groupBy("invoice_id", "artist_id").agg(F.sum("v").alias("v")))
    per_customer = (per_invoice.join(invoices.select("invoice_id", "customer_id"), "invoice_id")
                    .groupBy("customer_id", "artist_id").agg(F.sum("v").alias("amount_spent"))
                    .join(names, "artist_id"))
    return per_customer.join(customers.select("customer_id", "first_name", "last_name"),
                             "customer_id").select(
        "customer_id", "first_name", "last_name", "artist_name",
        F.col("amount_spent").cast("decimal(38,2)").alias("amount_spent"))


def _genre_purchases(customers: DataFrame, invoices: DataFrame, lines: DataFrame,
                     tracks: DataFrame) -> DataFrame:
    """Invoice-line counts per customer country and genre, reduced per
    invoice and per customer before the wider joins."""
    per_invoice = (lines.select("invoice_id", "track_id")
                   .join(tracks.select("track_id", "genre_id", "genre_name"), "track_id")
                   .groupBy("invoice_id", "genre_id", "genre_name")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_customer = (per_invoice.join(invoices.select("invoice_id", "customer_id"), "invoice_id")
                    .groupBy("customer_id", "genre_id", "genre_name").agg(F.sum("n").alias("n")))
    return (per_customer.join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("country", "genre_id", "genre_name").agg(F.sum("n").alias("purchases")))


def music_top_genre_by_country(customers: DataFrame, invoices: DataFrame, lines: DataFrame,
                               tracks: DataFrame, ties: bool = False) -> DataFrame:
    """The most purchased genre per customer country (one, or all ties)."""
    p = _genre_purchases(customers, invoices, lines, tracks)
    if ties:
        top = rank_filter(p, [F.col("purchases").desc()], 1, ["country"], "rank", "RowNo")
    else:
        top = first_per_group(p, ["country"], [F.col("purchases").desc(), F.col("genre_id")], "RowNo")
    return top.select("purchases", "country", F.col("genre_name").alias("name"), "genre_id", "RowNo")


def music_top_customer_by_country(customers: DataFrame, invoices: DataFrame,
                                  ties: bool = False) -> DataFrame:
    """The top-spending customer per billing country (one, or all ties)."""
    spend = (invoices.groupBy("billing_country", "customer_id")
             .agg(F.sum("total").alias("total_spending"))
             .join(customers.select("customer_id", "first_name", "last_name"), "customer_id"))
    if ties:
        top = rank_filter(spend, [F.col("total_spending").desc()], 1, ["billing_country"],
                          "rank", "RowNo")
    else:
        top = first_per_group(spend, ["billing_country"],
                              [F.col("total_spending").desc(), F.col("customer_id")], "RowNo")
    return top.select("customer_id", "first_name", "last_name", "billing_country",
                      "total_spending", "RowNo")


def run_music_senior_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return music_senior_employee(Store(spark, data_dir).employees)


def run_music_invoices_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return music_invoices_by_country(Store(spark, data_dir).invoices)


def run_music_top_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return music_top_totals(Store(spark, data_dir).invoices)


def run_music_best_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return music_best_city(Store(spark, data_dir).invoices)


def run_music_best_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_best_customer(s.customers, s.invoices)


def run_music_genre_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_genre_listeners(s.customers, s.invoices, s.lines, s.tracks)


def run_music_genre_listeners_named(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_genre_listeners_named(s.customers, s.invoices, s.lines, s.tracks)


def run_music_top_genre_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return music_top_genre_artists(Store(spark, data_dir).tracks)


def run_music_long_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return music_long_tracks(Store(spark, data_dir).tracks)


def run_music_top_artist_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_top_artist_spend(s.customers, s.invoices, s.lines, s.tracks)


def run_music_top_genre_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_top_genre_by_country(s.customers, s.invoices, s.lines, s.tracks)


def run_music_top_genre_by_country_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_top_genre_by_country(s.customers, s.invoices, s.lines, s.tracks, ties=True)


def run_music_top_customer_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_top_customer_by_country(s.customers, s.invoices)


def run_music_top_customer_by_country_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_top_customer_by_country(s.customers, s.invoices, ties=True)


def music_albums_bought_together(invoices: DataFrame, lines: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """For each album, the ``k`` other albums whose buyers overlap most with its own."""
    albums = tracks.where(F.col("album_id").isNotNull())
    bought = (lines.select("invoice_id", "track_id").join(albums.select("track_id", "album_id"), "track_id")
              .join(invoices.where(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id"), "invoice_id")
              .select("customer_id", "album_id").distinct())
    titles = albums.groupBy(F.col("album_id").alias("other")).agg(F.min("album_title").alias("companion_title"))
    return most_alike(bought, "customer_id", "album_id", k).join(titles, "other").select(
        "album_id", F.col("other").alias("companion_id"), "companion_title", F.col("shared").alias("shared_buyers"),
        "similarity", "place")


def run_music_albums_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return music_albums_bought_together(s.invoices, s.lines, s.tracks)


def music_customer_retention(invoices: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month (``cohort``), how many bought again in
    each later month, and for how much.  Invoices without value are no purchases.

    Purchases are summed by customer and month first, so a busy customer is no burden.
    """
    bought = (invoices.where("total > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL")
              .groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"))
              .agg(F.sum("total").alias("spent")))
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    later = F.months_between("month", "cohort").cast("int")
    active = (bought.join(first, "customer_id").groupBy("cohort", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active"), F.sum("spent").cast("decimal(38,2)").alias("revenue")))
    return active.join(sizes, "cohort").select(
        "cohort", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"),
        "revenue")


def run_music_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return music_customer_retention(Store(spark, data_dir).invoices)


# DuckDB statements of what each report returns, over a view per table.

SENIOR_EMPLOYEE_SQL = """
SELECT title, last_name, first_name FROM music_employees
ORDER BY levels DESC NULLS LAST, employee_id LIMIT 1
"""

INVOICES_BY_COUNTRY_SQL = """
SELECT COUNT(*) AS c, billing_country FROM music_invoices GROUP BY billing_country
"""

TOP_TOTALS_SQL = """
SELECT DISTINCT total FROM music_invoices ORDER BY total DESC LIMIT 3
"""

BEST_CITY_SQL = """
SELECT billing_city, SUM(total) AS InvoiceTotal FROM music_invoices GROUP BY billing_city
ORDER BY InvoiceTotal DESC, billing_city ASC NULLS LAST LIMIT 1
"""

BEST_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, SUM(i.total) AS total_spending
FROM music_customers c JOIN music_invoices i ON c.customer_id = i.customer_id
GROUP BY 1, 2, 3 ORDER BY total_spending DESC, c.customer_id LIMIT 1
"""

GENRE_LISTENERS_SQL = """
SELECT DISTINCT c.email, c.first_name, c.last_name
FROM music_customers c
JOIN music_invoices i ON c.customer_id = i.customer_id
JOIN music_invoice_lines l ON l.invoice_id = i.invoice_id
WHERE l.track_id IN (SELECT track_id FROM music_tracks WHERE genre_name = 'Rock')
"""

GENRE_LISTENERS_NAMED_SQL = """
SELECT DISTINCT c.email AS Email, c.first_name AS FirstName, c.last_name AS LastName,
       t.genre_name AS Name
FROM music_customers c
JOIN music_invoices i ON c.customer_id = i.customer_id
JOIN music_invoice_lines l ON l.invoice_id = i.invoice_id
JOIN music_tracks t ON t.track_id = l.track_id
WHERE t.genre_name = 'Rock'
"""

TOP_GENRE_ARTISTS_SQL = """
SELECT artist_id, MIN(artist_name) AS name, COUNT(*) AS number_of_songs
FROM music_tracks WHERE genre_name = 'Rock' GROUP BY artist_id
ORDER BY number_of_songs DESC, artist_id LIMIT 10
"""

LONG_TRACKS_SQL = """
SELECT name, milliseconds FROM music_tracks
WHERE milliseconds > (SELECT AVG(milliseconds) FROM music_tracks)
"""

TOP_ARTIST_SPEND_SQL = """
WITH best AS (SELECT t.artist_id FROM music_invoice_lines l
              JOIN music_tracks t ON l.track_id = t.track_id
              GROUP BY t.artist_id
              ORDER BY SUM(l.unit_price * l.quantity) DESC, t.artist_id LIMIT 1)
SELECT c.customer_id, c.first_name, c.last_name,
       (SELECT MIN(n.artist_name) FROM music_tracks n JOIN best ON n.artist_id = best.artist_id) AS artist_name,
       SUM(l.unit_price * l.quantity) AS amount_spent
FROM music_invoice_lines l
JOIN music_tracks t ON l.track_id = t.track_id
JOIN best b ON t.artist_id = b.artist_id
JOIN music_invoices i ON i.invoice_id = l.invoice_id
JOIN music_customers c ON c.customer_id = i.customer_id
GROUP BY 1, 2, 3
"""

_GENRE_PURCHASES = """
WITH p AS (SELECT c.country, t.genre_id, t.genre_name, COUNT(*) AS purchases
           FROM music_invoice_lines l
           JOIN music_invoices i ON l.invoice_id = i.invoice_id
           JOIN music_customers c ON c.customer_id = i.customer_id
           JOIN music_tracks t ON t.track_id = l.track_id
           GROUP BY 1, 2, 3)
"""

TOP_GENRE_BY_COUNTRY_SQL = _GENRE_PURCHASES + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY purchases DESC, genre_id) AS RowNo
        FROM p)
SELECT purchases, country, genre_name AS name, genre_id, RowNo FROM r WHERE RowNo = 1
"""

TOP_GENRE_BY_COUNTRY_TIES_SQL = _GENRE_PURCHASES + """
, r AS (SELECT *, RANK() OVER (PARTITION BY country ORDER BY purchases DESC) AS RowNo FROM p)
SELECT purchases, country, genre_name AS name, genre_id, RowNo FROM r WHERE RowNo = 1
"""

_CUSTOMER_SPEND = """
WITH s AS (SELECT i.billing_country, c.customer_id, c.first_name, c.last_name,
                  SUM(i.total) AS total_spending
           FROM music_invoices i JOIN music_customers c ON c.customer_id = i.customer_id
           GROUP BY 1, 2, 3, 4)
"""

TOP_CUSTOMER_BY_COUNTRY_SQL = _CUSTOMER_SPEND + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY billing_country
                                     ORDER BY total_spending DESC, customer_id) AS RowNo FROM s)
SELECT customer_id, first_name, last_name, billing_country, total_spending, RowNo
FROM r WHERE RowNo = 1
"""

TOP_CUSTOMER_BY_COUNTRY_TIES_SQL = _CUSTOMER_SPEND + """
, r AS (SELECT *, RANK() OVER (PARTITION BY billing_country ORDER BY total_spending DESC) AS RowNo
        FROM s)
SELECT customer_id, first_name, last_name, billing_country, total_spending, RowNo
FROM r WHERE RowNo = 1
"""

ALBUMS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT i.customer_id, t.album_id
           FROM music_invoice_lines l JOIN music_invoices i USING (invoice_id) JOIN music_tracks t USING (track_id)
           WHERE t.album_id IS NOT NULL AND i.customer_id IS NOT NULL),
n AS (SELECT album_id, COUNT(*) AS n FROM o GROUP BY album_id),
p AS (SELECT a.album_id, b.album_id AS companion_id, COUNT(*) AS shared
      FROM o a JOIN o b ON a.customer_id = b.customer_id AND a.album_id <> b.album_id GROUP BY ALL),
s AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN n x ON x.album_id = p.album_id JOIN n y ON y.album_id = p.companion_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY album_id ORDER BY similarity DESC, companion_id) AS place FROM s)
SELECT album_id, companion_id, (SELECT MIN(album_title) FROM music_tracks t WHERE t.album_id = companion_id),
       shared, similarity, place
FROM r WHERE place <= 10
"""

CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT customer_id, total, date_trunc('month', invoice_date) AS month,
                  date_trunc('month', MIN(invoice_date) OVER (PARTITION BY customer_id)) AS cohort
           FROM music_invoices WHERE total > 0),
sizes AS (SELECT cohort, COUNT(DISTINCT customer_id) AS customers FROM p GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       ANY_VALUE(customers) AS customers, COUNT(DISTINCT customer_id) AS active,
       COUNT(DISTINCT customer_id) / ANY_VALUE(customers) AS retention, SUM(total) AS revenue
FROM p JOIN sizes USING (cohort) GROUP BY 1, 2
"""
