"""The keyed MERGE statement sent to the database."""

from groovestore.sources.jdbc import merge_statement


def test_merge_updates_non_key_columns_and_inserts_new_keys():
    sql = merge_statement("release_artist", "release_artist_staging")
    assert sql.startswith("MERGE INTO release_artist t USING release_artist_staging s ON (")
    assert "t.release_id = s.release_id AND t.artist_id = s.artist_id AND t.role = s.role AND t.anv = s.anv" in sql
    assert "WHEN MATCHED THEN UPDATE SET t.join_text = s.join_text" in sql
    assert sql.endswith(
        "WHEN NOT MATCHED THEN INSERT (release_id, artist_id, role, join_text, anv) "
        "VALUES (s.release_id, s.artist_id, s.role, s.join_text, s.anv)"
    )


def test_key_only_tables_only_insert():
    sql = merge_statement("genre", "genre_staging")
    assert "WHEN MATCHED" not in sql
    assert "WHEN NOT MATCHED THEN INSERT (genre_name) VALUES (s.genre_name)" in sql
