"""Every report as a function of (spark, folder of catalogue tables).

These are the entry points a scheduler calls.  Each loads the tables it
needs from ``folder`` (``<folder>/<table>.parquet``) and returns a DataFrame.
Most are lazy; graph reports, profiles and jobs that write files run some
steps while they are being built.  Jobs that write output create their target
under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import fresh_folder, load_catalogue, read_table
from marquee.operators import costars, graph, influence, people, quality, records, sketches
from marquee.operators import snapshots, titles
from marquee.plans import profiles, project, reports
from marquee.schemas import TITLE_BASICS
from marquee.sources import dumps
from marquee.sources.tables import export_json, read_export, read_lines, read_partitioned
from marquee.sources.tables import write_partitioned


def _credits(spark: SparkSession, folder: str) -> DataFrame:
    return people.acting_credits(read_table(spark, folder, "title_principals"))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_title_count(_credits(spark, folder))


# Titles ---------------------------------------------------------------------


def top_genre_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    return titles.top_genre_per_decade(read_table(spark, folder, "title_basics"))


def genre_title_rows(spark: SparkSession, folder: str) -> DataFrame:
    return titles.genre_title_rows(read_table(spark, folder, "title_basics"))


def genre_decade_counts(spark: SparkSession, folder: str) -> DataFrame:
    return titles.genre_decade_counts(read_table(spark, folder, "title_basics"))


def best_title_per_year(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return titles.best_title_per_year(cat.basics, cat.ratings)


def best_title_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return titles.best_title_per_decade(cat.basics, cat.ratings)


def decade_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return titles.decade_rating_summary(cat.basics, cat.ratings)


def rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return titles.rated_titles(cat.basics, cat.ratings)


def ratings_fixed_table(spark: SparkSession, folder: str) -> DataFrame:
    return titles.fixed_ratings(read_table(spark, folder, "title_ratings"))


def title_cast_size(spark: SparkSession, folder: str) -> DataFrame:
    return titles.title_cast_size(_credits(spark, folder))


def largest_casts(spark: SparkSession, folder: str) -> DataFrame:
    return titles.largest_casts(_credits(spark, folder), read_table(spark, folder, "title_basics"))


# Performers -----------------------------------------------------------------


def acting_credits(spark: SparkSession, folder: str) -> DataFrame:
    return _credits(spark, folder)


def actor_title_count(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder)


def top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return people.top_actors(_counts(spark, folder))


def top_actors_with_names(spark: SparkSession, folder: str) -> DataFrame:
    return people.top_actors_with_names(_counts(spark, folder), read_table(spark, folder, "name_basics"))


def approx_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_actors(_credits(spark, folder))


def actor_age(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_age(read_table(spark, folder, "name_basics"))


def credits_with_years(spark: SparkSession, folder: str) -> DataFrame:
    return people.credits_with_years(_credits(spark, folder), read_table(spark, folder, "title_basics"))


def actor_active_years(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_active_years(_credits(spark, folder), read_table(spark, folder, "title_basics"))


def credits_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return people.credits_with_ratings(_credits(spark, folder), read_table(spark, folder, "title_ratings"))


def actor_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_mean_rating(_credits(spark, folder), read_table(spark, folder, "title_ratings"))


def actor_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_top_titles(_credits(spark, folder), read_table(spark, folder, "title_ratings"))


def actor_top_titles_text(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_top_titles_text(
        _credits(spark, folder), read_table(spark, folder, "title_ratings")
    )


def _people_counts(spark: SparkSession, folder: str) -> DataFrame:
    return people.people_with_credit_counts(read_table(spark, folder, "name_basics"), _counts(spark, folder))


def people_with_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _people_counts(spark, folder)


def generation_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return people.generation_top_actors(_people_counts(spark, folder))


def generation_top_actors_text(spark: SparkSession, folder: str) -> DataFrame:
    return people.generation_top_actors_text(_people_counts(spark, folder))


def actor_generation(spark: SparkSession, folder: str) -> DataFrame:
    generation = people.generation_top_actors(_people_counts(spark, folder))
    return people.actor_generation(read_table(spark, folder, "name_basics"), generation)


def generation_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return people.generation_sizes(read_table(spark, folder, "name_basics"), _credits(spark, folder))


def actor_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_genre_counts(_credits(spark, folder), read_table(spark, folder, "title_basics"))


def actor_top_genre(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_top_genre(actor_genre_counts(spark, folder))


def actor_decade_activity(spark: SparkSession, folder: str) -> DataFrame:
    return people.actor_decade_activity(_credits(spark, folder), read_table(spark, folder, "title_basics"))


def title_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return titles.title_type_summary(cat.basics, cat.ratings)


# Co-stars -------------------------------------------------------------------


def co_star_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return costars.co_star_pairs(_credits(spark, folder))


def co_star_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return costars.co_star_pair_counts(_credits(spark, folder))


def actor_co_stars(spark: SparkSession, folder: str) -> DataFrame:
    return costars.actor_co_stars(co_star_pair_counts(spark, folder))


def co_star_counts(spark: SparkSession, folder: str) -> DataFrame:
    return costars.co_star_counts(co_star_pair_counts(spark, folder))


def top_co_star_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return costars.top_co_star_pairs(co_star_pair_counts(spark, folder))


def most_connected_actors(spark: SparkSession, folder: str) -> DataFrame:
    return costars.most_connected_actors(co_star_counts(spark, folder))


def approx_distinct_co_stars(spark: SparkSession, folder: str) -> DataFrame:
    return costars.approx_distinct_co_stars(_credits(spark, folder))


def co_star_hops(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Hops from ``source``; by default the most-credited performer."""
    credits = _credits(spark, folder)
    if source is None:
        first = people.top_actors(people.actor_title_count(credits), 1).first()
        if first is None:
            return spark.createDataFrame([], "nconst string, hops int")
        source = first["nconst"]
    return graph.co_star_hops(credits, source)


def co_star_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.co_star_components(_credits(spark, folder))


# Profiles -------------------------------------------------------------------


def actor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.actor_profiles(load_catalogue(spark, folder))


def actor_profile_no_generation(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.actor_profile_no_generation(load_catalogue(spark, folder))


def actor_profiles_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile lines to a new folder and read them back."""
    target = fresh_folder(spark, "actor-profiles")
    profiles.write_profiles(profiles.actor_profiles(load_catalogue(spark, folder)), target)
    return profiles.profiles_from_lines(read_lines(spark, target))


def profile_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    credits = people.acting_credits(cat.principals)
    conditions = quality.person_conditions(cat.names, credits, cat.basics, cat.ratings)
    return quality.profile_dropouts(conditions)


# Reports and checks ---------------------------------------------------------


def catalogue_reports(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return reports.catalogue_reports(cat.basics, cat.ratings, cat.principals)


def credit_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.credit_category_counts(read_table(spark, folder, "title_principals"))


def integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return quality.integrity_checks(cat.basics, cat.ratings, cat.principals, cat.names)


def curated_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.curated_row_counts(load_catalogue(spark, folder).tables())


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types as stored, so that a table loaded wrongly shows."""
    names = load_catalogue(spark, folder).tables()
    return quality.describe_tables(
        spark, {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}
    )


def preview_title_basics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_basics").limit(10)


def titles_by_start_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the titles partitioned by start year, then read the copy back whole."""
    target = fresh_folder(spark, "titles-by-start-year")
    write_partitioned(read_table(spark, folder, "title_basics"), target, "startYear", ["tconst"])
    return read_partitioned(spark, target, TITLE_BASICS, "startYear")


def titles_of_year(spark: SparkSession, copy: str, year: int) -> DataFrame:
    """One year of a partitioned copy; only that year's folder is read."""
    return read_partitioned(spark, copy, TITLE_BASICS, "startYear").where(
        F.col("startYear") == F.lit(year)
    )


def dump_line_problems(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dump_line_problems(_dump_lines(spark, folder))


# Charts and filmographies ----------------------------------------------------


def weighted_title_charts(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return titles.weighted_title_charts(cat.basics, cat.ratings)


def person_filmographies(spark: SparkSession, folder: str) -> DataFrame:
    cat = load_catalogue(spark, folder)
    return people.person_filmographies(cat.principals, cat.names, cat.basics, cat.ratings)


def title_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export every title with its rating and credits as JSON lines; the records as exported."""
    cat = load_catalogue(spark, folder)
    found = records.title_records(cat.basics, cat.ratings, cat.principals, cat.names)
    target = fresh_folder(spark, "title-records")
    export_json(found, target)
    return read_export(spark, target, found.schema)


def character_portrayals(spark: SparkSession, folder: str) -> DataFrame:
    return people.character_portrayals(read_table(spark, folder, "title_principals"))


def co_star_pair_titles(spark: SparkSession, folder: str) -> DataFrame:
    return costars.co_star_pair_titles(_credits(spark, folder))


def co_star_influence(spark: SparkSession, folder: str) -> DataFrame:
    return influence.co_star_influence(_credits(spark, folder))


# From raw dump lines ---------------------------------------------------------


def _dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/dump_lines.parquet")


def dumps_to_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump lines as a catalogue of its own, print its reports and profile its people."""
    return project.dumps_to_profiles(
        spark, _dump_lines(spark, folder), fresh_folder(spark, "warehouse"),
        fresh_folder(spark, "profiles"))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the delivered dump lines would change in the loaded tables."""
    delivered = project.parsed_tables(_dump_lines(spark, folder))
    return snapshots.snapshot_changes(load_catalogue(spark, folder).tables(), delivered)
