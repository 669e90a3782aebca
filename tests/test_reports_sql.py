"""Store reports against their DuckDB reference SQL."""

import pytest

from groovestore.plans import analytics, checks, reports
from oracle import duck, duck_rows, same_bag, spark_rows

CASES = [
    (reports.collection_flat, reports.COLLECTION_FLAT_SQL, True),
    (reports.recent_additions, reports.RECENT_ADDITIONS_SQL, True),
    (reports.artist_release_counts, reports.ARTIST_RELEASE_COUNTS_SQL, True),
    (reports.genre_release_counts, reports.GENRE_RELEASE_COUNTS_SQL, True),
    (reports.style_release_counts, reports.STYLE_RELEASE_COUNTS_SQL, True),
    (reports.release_tag_lists, reports.RELEASE_TAG_LISTS_SQL, False),
    (reports.collection_denormalized, reports.COLLECTION_DENORMALIZED_SQL, False),
    (checks.check_load, checks.CHECK_LOAD_SQL, False),
    (analytics.artists_per_year, analytics.ARTISTS_PER_YEAR_SQL, False),
    (analytics.artist_roles, analytics.ARTIST_ROLES_SQL, False),
    (analytics.acquisition_trend, analytics.ACQUISITION_TREND_SQL, False),
    (analytics.genre_distribution, analytics.GENRE_DISTRIBUTION_SQL, False),
    (analytics.style_distribution, analytics.STYLE_DISTRIBUTION_SQL, False),
    (analytics.duplicate_copies, analytics.DUPLICATE_COPIES_SQL, False),
    (analytics.namesake_artists, analytics.NAMESAKE_ARTISTS_SQL, False),
    (analytics.artist_name_variations, analytics.ARTIST_NAME_VARIATIONS_SQL, False),
    (analytics.folder_summary, analytics.FOLDER_SUMMARY_SQL, False),
    (analytics.rating_distribution, analytics.RATING_DISTRIBUTION_SQL, False),
    (analytics.releases_per_decade, analytics.RELEASES_PER_DECADE_SQL, False),
    (analytics.country_release_counts, analytics.COUNTRY_RELEASE_COUNTS_SQL, True),
    (analytics.released_date_parts, analytics.RELEASED_DATE_PARTS_SQL, False),
    (analytics.collection_growth, analytics.COLLECTION_GROWTH_SQL, False),
    (analytics.top_artists_per_genre, analytics.TOP_ARTISTS_PER_GENRE_SQL, False),
    (analytics.genre_style_cooccurrence, analytics.GENRE_STYLE_COOCCURRENCE_SQL, False),
    (analytics.artist_first_last_added, analytics.ARTIST_FIRST_LAST_ADDED_SQL, False),
    (analytics.tag_spelling_variants, analytics.TAG_SPELLING_VARIANTS_SQL, False),
    (analytics.rating_by_decade, analytics.RATING_BY_DECADE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql, ordered):
    path = f"{data_dir}/{folder}"
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    if ordered:
        assert got == want
    else:
        assert same_bag(got, want)
