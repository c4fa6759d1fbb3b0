"""What a title page or a search index shows: seasons with their ratings, and one complete record per title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.functions.text import KNOWN_FOR, PRINCIPAL
from reelmerge.operators.merge import differs
from reelmerge.plans.stored import Merged
from reelmerge.sinks.tables import write_table

# The lists of people in a record, by what links a person to the title.
PEOPLE = {"principals": str(PRINCIPAL), "known_for": str(KNOWN_FOR), "directors": "director", "writers": "writer"}
PERSON = "array<struct<name_id: string, primary_name: string>>"
# Tables that records take lists from.  Loads only add rows to them.
GROWING = ("links", "crew", "akas")


def season_ratings(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rate each season of each series by its episodes: mean rating weighted by votes, and the best episode.

    Episodes without a season are left out; those without a rating or votes only count as episodes.  Ties for the best
    go to more votes, then to the smaller title.  One partial aggregate does it all, so a series with very many episodes
    costs one row per task.
    """
    rated = "average_rating is not null and num_votes > 0"
    rows = episodes.filter("season_number is not null").join(ratings, "title_id", "left")
    return rows.groupBy(F.col("parent_title_id").alias("series_id"), "season_number").agg(
        F.count("*").alias("episodes"),
        F.expr(f"count_if({rated})").alias("rated_episodes"),
        F.expr(f"coalesce(sum(num_votes) filter (where {rated}), 0L)").alias("votes"),
        F.expr(f"sum(average_rating * num_votes) filter (where {rated}) / sum(num_votes) filter (where {rated})")
        .alias("season_rating"),
        F.expr(f"min_by(title_id, struct(-average_rating, -num_votes, title_id)) filter (where {rated})")
        .alias("best_episode_id"))


def title_records(tables: dict[str, DataFrame]) -> DataFrame:
    """One record per stored title: attributes, rating, series, people by role and alternative titles.

    ``tables`` are the catalogue's written tables.  Lists are complete, sorted and without repeats; a title without any
    has empty ones.  Lists are gathered by aggregates that combine within each task first, so a title with very many
    lines sends its distinct people and names only.
    """
    people = tables["links"].select("title_id", "name_id", F.col("relation_type").cast("string").alias("role"))
    people = people.unionByName(tables["crew"]).join(tables["names"].select("name_id", "primary_name"), "name_id")
    person = F.struct("name_id", "primary_name")
    people = people.groupBy("title_id").agg(*(
        F.array_sort(F.collect_set(F.when(F.col("role") == role, person))).alias(name) for name, role in PEOPLE.items()))
    other = tables["akas"].groupBy("title_id").agg(F.array_sort(F.collect_set("title")).alias("alternative_titles"))
    series = tables["episodes"].select("title_id", F.col("parent_title_id").alias("series_id"))
    records = tables["titles"].select("title_id", "title_type", "primary_title", "start_year", "genres")
    for part in (series, tables["ratings"], people, other):
        records = records.join(part, "title_id", "left")
    return records.select(
        "title_id", "title_type", "primary_title", "start_year", "genres", "series_id", "average_rating", "num_votes",
        *(F.coalesce(name, F.array().cast(PERSON)).alias(name) for name in PEOPLE),
        F.coalesce("alternative_titles", F.array().cast("array<string>")).alias("alternative_titles"))


def changed_records(records: DataFrame, merged: Merged) -> DataFrame:
    """Records that a merge of new dumps adds to ``records`` or changes there, with ``change``.

    ``records`` are those of the tables before the merge.  Only titles that some change of a table names are looked at,
    and their stored lists are kept: people and alternative titles are gathered from new rows alone and added to them.
    A record that ends as it began is left out.
    """
    touched = None
    for name, rows in merged.changes.items():
        if name != "names":  # stored people never change, and new ones come with a link
            touched = rows.select("title_id") if touched is None else touched.union(rows.select("title_id"))
    touched = write_table(touched.distinct(), "touched-titles")
    tables = {}
    for name, table in merged.tables.items():
        if name in GROWING:
            tables[name] = merged.changes[name].drop("change") if name in merged.changes else table.limit(0)
        else:
            tables[name] = table if name == "names" else table.join(touched, "title_id", "left_semi")
    new = title_records(tables)
    values = [c for c in new.columns if c not in tables["titles"].columns]  # the others of a stored title never change
    old = records.select("title_id", F.struct(*values).alias("_old"))
    stored = F.col("_old").isNotNull()
    lists = {name: F.concat(f"_old.{name}", name) for name in PEOPLE}  # a new link's person is not in the stored list
    lists["alternative_titles"] = F.array_union("_old.alternative_titles", "alternative_titles")
    rows = new.join(old, "title_id", "left").withColumns(
        {name: F.when(stored, F.array_sort(both)).otherwise(F.col(name)) for name, both in lists.items()})
    rows = rows.filter(~stored | differs(F.struct(*values), F.col("_old")))
    return rows.select("title_id", F.when(stored, "updated").otherwise("inserted").alias("change"), *new.columns[1:])


def genre_charts(genres: DataFrame, titles: DataFrame, ratings: DataFrame, places: int = 250,
                 pull: int = 25000) -> DataFrame:
    """The best-rated titles of every genre; ``pull`` votes of the average rating are added to each title's own.

    ``genres`` has a row per title and genre.  Of each genre only ``places`` rows per task reach its ranking.
    """
    rated = ratings.filter("average_rating is not null and num_votes > 0")
    # A sum of decimals is the same in any order, so that places don't depend on how rows were dealt to tasks.
    mean = F.lit(rated.agg(F.avg(F.col("average_rating").try_cast("decimal(38,10)"))).first()[0]).cast("double")
    scored = rated.withColumn(
        "score", (F.col("num_votes") * F.col("average_rating") + pull * mean) / (F.col("num_votes") + pull))
    rows = genres.filter("genre <> ''").select("title_id", "genre").distinct().join(scored, "title_id")
    best = Window.partitionBy("genre").orderBy(F.desc("score"), F.desc("num_votes"), "title_id")
    placed = rows.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= places)
    return placed.join(titles.select("title_id", "primary_title"), "title_id").select(
        "genre", "place", "title_id", "primary_title", "average_rating", "num_votes", "score")
