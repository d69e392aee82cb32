"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables it needs
from ``<data_dir>/<table>.parquet`` and returns the analysis as a lazy DataFrame.

Parameters keep the defaults of the underlying analysis; call the functions in
``reelstats.plans`` directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import catalog, compat, ratings, user_tags
from reelstats.session import new_work_dir
from reelstats.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- the seven original reports

def movies_per_year(spark, data_dir):
    return catalog.movies_per_year(_t(spark, data_dir, "movies"))


def genre_count_per_movie(spark, data_dir):
    return catalog.genre_count_per_movie(_t(spark, data_dir, "movies"))


def avg_genres_per_movie(spark, data_dir):
    return catalog.avg_genres_per_movie(_t(spark, data_dir, "movies"))


def genre_avg_rating(spark, data_dir):
    return ratings.genre_avg_rating(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def genre_combo_avg_rating(spark, data_dir):
    return ratings.genre_combo_avg_rating(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def top_genre_combos(spark, data_dir):
    return ratings.top_genre_combos(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def movies_matching_genre(spark, data_dir):
    return catalog.movies_matching_genre(_t(spark, data_dir, "movies"))


def count_matching_genre(spark, data_dir):
    return catalog.count_matching_genre(_t(spark, data_dir, "movies"))


def movies_per_genre(spark, data_dir):
    return catalog.movies_per_genre(_t(spark, data_dir, "movies"))


# ---------------------------------------------------------------- original readings of raw lines

def movies_per_year_compat(spark, data_dir):
    return compat.movies_per_year_compat(_t(spark, data_dir, "catalogue_feed"))


def genre_count_per_movie_compat(spark, data_dir):
    return compat.genre_count_per_movie_compat(_t(spark, data_dir, "catalogue_feed"))


def avg_genres_per_movie_compat(spark, data_dir):
    return compat.avg_genres_per_movie_compat(_t(spark, data_dir, "catalogue_feed"))


# ---------------------------------------------------------------- catalogue

def movie_release_year(spark, data_dir):
    return catalog.movie_release_year(_t(spark, data_dir, "movies"))


def movie_genres(spark, data_dir):
    return catalog.movie_genres(_t(spark, data_dir, "movies"))


def genre_pair_counts(spark, data_dir):
    return catalog.genre_pair_counts(_t(spark, data_dir, "movies"))


def genre_combo_counts(spark, data_dir):
    return catalog.genre_combo_counts(_t(spark, data_dir, "movies"))


def movies_per_decade_genre(spark, data_dir):
    return catalog.movies_per_decade_genre(_t(spark, data_dir, "movies"))


def genre_year_rollup(spark, data_dir):
    return catalog.genre_year_rollup(_t(spark, data_dir, "movies"))


def duplicate_titles(spark, data_dir):
    return catalog.duplicate_titles(_t(spark, data_dir, "movies"))


def title_search(spark, data_dir):
    return catalog.title_search(_t(spark, data_dir, "movies"))


def frequent_genre_sets(spark, data_dir):
    return catalog.frequent_genre_sets(_t(spark, data_dir, "movies"))


def genre_count_distribution(spark, data_dir):
    return catalog.genre_count_distribution(_t(spark, data_dir, "movies"))


def catalogue_quality_report(spark, data_dir):
    return catalog.catalogue_quality_report(_t(spark, data_dir, "movies"))


# ---------------------------------------------------------------- catalogue feed


# ---------------------------------------------------------------- ratings

def _rm(spark, data_dir):
    return _t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies")


def validate_ratings(spark, data_dir):
    return ratings.validate_ratings(*_rm(spark, data_dir))


def clean_ratings(spark, data_dir):
    return ratings.clean_ratings(*_rm(spark, data_dir))


def current_ratings(spark, data_dir):
    return ratings.current_ratings(*_rm(spark, data_dir))


def movie_rating_stats(spark, data_dir):
    return ratings.movie_rating_stats(*_rm(spark, data_dir))


def top_rated_movies(spark, data_dir):
    return ratings.top_rated_movies(*_rm(spark, data_dir))


def most_rated_movies(spark, data_dir):
    return ratings.most_rated_movies(*_rm(spark, data_dir))


def top_rated_per_genre(spark, data_dir):
    return ratings.top_rated_per_genre(*_rm(spark, data_dir))


def user_rating_stats(spark, data_dir):
    return ratings.user_rating_stats(*_rm(spark, data_dir))


def user_genre_preferences(spark, data_dir):
    return ratings.user_genre_preferences(*_rm(spark, data_dir))


def rating_histogram(spark, data_dir):
    return ratings.rating_histogram(_t(spark, data_dir, "ratings"))


def ratings_per_month(spark, data_dir):
    return ratings.ratings_per_month(*_rm(spark, data_dir))


def genre_avg_rating_by_year(spark, data_dir):
    return ratings.genre_avg_rating_by_year(*_rm(spark, data_dir))


def genre_avg_rating_by_decade(spark, data_dir):
    return ratings.genre_avg_rating_by_decade(*_rm(spark, data_dir))


def unrated_movies(spark, data_dir):
    return ratings.unrated_movies(_t(spark, data_dir, "movies"), _t(spark, data_dir, "ratings"))


def genre_rating_stats(spark, data_dir):
    return ratings.genre_rating_stats(*_rm(spark, data_dir))


def user_sessions(spark, data_dir):
    return ratings.user_sessions(*_rm(spark, data_dir))


def user_cohort_retention(spark, data_dir):
    return ratings.user_cohort_retention(*_rm(spark, data_dir))


def movie_yearly_rank_change(spark, data_dir):
    return ratings.movie_yearly_rank_change(*_rm(spark, data_dir))


def movie_rating_moving_average(spark, data_dir):
    return ratings.movie_rating_moving_average(*_rm(spark, data_dir))


def ratings_before_release(spark, data_dir):
    return ratings.ratings_before_release(*_rm(spark, data_dir))


def suspicious_raters(spark, data_dir):
    return ratings.suspicious_raters(_t(spark, data_dir, "ratings"))


# ---------------------------------------------------------------- genome


# ---------------------------------------------------------------- user tags

def normalize_user_tags(spark, data_dir):
    return user_tags.normalize_user_tags(_t(spark, data_dir, "user_tags"))


def user_tag_counts(spark, data_dir):
    return user_tags.user_tag_counts(_t(spark, data_dir, "user_tags"))


def movies_user_tagged_as(spark, data_dir):
    return user_tags.movies_user_tagged_as(_t(spark, data_dir, "user_tags"), _t(spark, data_dir, "movies"))


def top_user_tags_per_movie(spark, data_dir):
    return user_tags.top_user_tags_per_movie(_t(spark, data_dir, "user_tags"))


def tag_linked_movie_groups(spark, data_dir):
    return user_tags.tag_linked_movie_groups(_t(spark, data_dir, "user_tags"))


def user_tag_genome_agreement(spark, data_dir):
    return user_tags.user_tag_genome_agreement(_t(spark, data_dir, "user_tags"),
                                               _t(spark, data_dir, "genome_scores"),
                                               _t(spark, data_dir, "genome_tags"))


# ---------------------------------------------------------------- report application

def _report_inputs(spark, data_dir):
    return (_t(spark, data_dir, "movies"), _t(spark, data_dir, "ratings"),
            _t(spark, data_dir, "genome_scores"), _t(spark, data_dir, "genome_tags"))


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_raters_per_genre(spark, data_dir):
    from reelstats.plans import sketches
    return sketches.approx_distinct_raters_per_genre(*_rm(spark, data_dir))


def approx_median_rating_per_movie(spark, data_dir):
    from reelstats.plans import sketches
    return sketches.approx_median_rating_per_movie(*_rm(spark, data_dir))


def approx_most_rated_movies(spark, data_dir):
    from reelstats.plans import sketches
    return sketches.approx_most_rated_movies(_t(spark, data_dir, "ratings"))


def sample_ratings_by_genre(spark, data_dir):
    from reelstats.plans import sketches
    return sketches.sample_ratings_by_genre(*_rm(spark, data_dir))


# ---------------------------------------------------------------- learned views

def _genome(spark, data_dir):
    return _t(spark, data_dir, "genome_scores"), _t(spark, data_dir, "genome_tags")


# ---------------------------------------------------------------- trends

def genre_share_by_release_year(spark, data_dir):
    from reelstats.plans import trends
    return trends.genre_share_by_release_year(_t(spark, data_dir, "movies"))


def movie_rating_spikes(spark, data_dir):
    from reelstats.plans import trends
    return trends.movie_rating_spikes(*_rm(spark, data_dir))


def user_taste_drift(spark, data_dir):
    from reelstats.plans import trends
    return trends.user_taste_drift(*_rm(spark, data_dir))


def tag_relevance_drift(spark, data_dir):
    from reelstats.plans import trends
    return trends.tag_relevance_drift(_t(spark, data_dir, "user_tags"), *_genome(spark, data_dir))


def next_rated_movies(spark, data_dir):
    from reelstats.plans import trends
    return trends.next_rated_movies(*_rm(spark, data_dir))


def gateway_movies(spark, data_dir):
    from reelstats.plans import trends
    return trends.gateway_movies(*_rm(spark, data_dir))


def movie_rating_shifts(spark, data_dir):
    from reelstats.plans import trends
    return trends.movie_rating_shifts(*_rm(spark, data_dir))


def tag_opinions(spark, data_dir):
    return user_tags.tag_opinions(_t(spark, data_dir, "user_tags"), *_rm(spark, data_dir))


def standardize_genres(spark, data_dir):
    return catalog.standardize_genres(_t(spark, data_dir, "movies"))


def bias_adjusted_movie_scores(spark, data_dir):
    from reelstats.plans import fair_scores
    return fair_scores.bias_adjusted_movie_scores(*_rm(spark, data_dir))


def similar_titles(spark, data_dir):
    return catalog.similar_titles(_t(spark, data_dir, "movies"))


# ---------------------------------------------------------------- changes of stored tables

def movie_profiles(spark, data_dir):
    from reelstats.plans import publish
    profiles = publish.movie_profiles(_t(spark, data_dir, "movies"), _t(spark, data_dir, "ratings"),
                                      _t(spark, data_dir, "user_tags"), *_genome(spark, data_dir))
    return publish.publish_profiles(profiles, new_work_dir(spark, "profiles"))


def dataset_release(spark, data_dir):
    from reelstats.plans import release
    return release.publish_release(_t(spark, data_dir, "movies"), _t(spark, data_dir, "ratings"),
                                   _t(spark, data_dir, "user_tags"), new_work_dir(spark, "releases"))


def genre_avg_rating_as_of(spark, data_dir):
    from reelstats.plans import catalogue_changes
    return catalogue_changes.genre_avg_rating_as_of(_t(spark, data_dir, "movies"), _t(spark, data_dir, "catalogue_feed"),
                                                    _t(spark, data_dir, "ratings"))


def current_ratings_merge(spark, data_dir):
    from reelstats.plans import rating_batches
    return rating_batches.merge_yearly(*_rm(spark, data_dir))


def catalogue_history(spark, data_dir):
    from reelstats.plans import catalogue_changes
    return catalogue_changes.catalogue_history(_t(spark, data_dir, "movies"), _t(spark, data_dir, "catalogue_feed"))


def catalogue_update_impact(spark, data_dir):
    from reelstats.plans import catalogue_changes
    return catalogue_changes.catalogue_update_impact(_t(spark, data_dir, "movies"), _t(spark, data_dir, "catalogue_feed"),
                                                     _t(spark, data_dir, "ratings"))


def consolidate_duplicate_movies(spark, data_dir):
    from reelstats.plans import catalogue_changes
    return catalogue_changes.consolidate_duplicate_movies(_t(spark, data_dir, "movies"), _t(spark, data_dir, "ratings"))
