"""Uploaded movie files added to the catalog, compared with one upload after another in plain SQL."""

from __future__ import annotations

import duckdb
import pandas as pd

from normalform.plans import catalog_uploads
from normalform.plans.catalog import CATALOG_COLUMNS
from normalform.plans.catalog_load import TABLES, normalize_catalog
from normalform.plans.catalog_sql import CATALOG_CTES
from normalform.sources import uploads as up
from normalform.sources.tables import read_committed
from tests.csv_reference import files, parse

SCHEMA = "upload_id bigint, path string, delimiter string, line_no bigint, line string"

# Made-up files: columns in another order, a movie that the catalog has, a repeated id, an invalid year,
# a movie whose links were waiting, one in two files, a file with a malformed record and one of other columns.
UPLOADS = {
    3: ["title,movie_id,year,director,genre,plot", 'Old Pier,10,1999,Ann Roe,"Sea, Crime",x', "Fog,70,2001,Ann Roe,Crime,",
        "Eel,70,2001,Bo Lim,Sea,", "Sand,71,20x1,Cy Ott,War,"],
    5: ["movie_id,title,year,genre,director,plot", '70,Abc,1990,"Noir","Ann Roe, Bo Lim",', "50,Found,2002,,,", "80,Reef,,,,"],
    6: ["movie_id,title,year,genre,director,plot", "90,Broken,2001"],
    7: ["movie_id,title,year,genre,director,other", "91,Other,2001,,,"],
}
CATALOG = [("10", "Pier", "1990", "Crime", "Ann Roe"), ("50", None, "1991", "Lost", "Di Fay")]


def _catalog(spark):
    rows = [{"movie_id": i, "title": t, "year": y, "genre": g, "director": d} for i, t, y, g, d in CATALOG]
    return spark.createDataFrame([tuple(r.get(c) for c in CATALOG_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in CATALOG_COLUMNS))


def _expected(catalog: pd.DataFrame, lines: list[tuple]) -> list[tuple]:
    """Every upload in turn, each read character by character."""
    con, uploads = duckdb.connect(), {}
    for upload_id, (_, delimiter, text, numbers) in sorted(files(lines).items()):
        (_, header), *body = parse(text, delimiter, numbers)
        named = header and sorted(h or "" for h in header) == sorted(catalog_uploads.MOVIE_FILE_HEADER)
        if named and all(r is not None and len(r) == len(header) for _, r in body):
            rows = [dict(zip(header, r)) for _, r in body]
            uploads[upload_id] = pd.DataFrame([[r.get(c) for c in CATALOG_COLUMNS] for r in rows],
                                              columns=CATALOG_COLUMNS, dtype=object)

    def ask(rows: pd.DataFrame, sql: str) -> list[tuple]:
        con.register("rows_now", rows)
        con.execute("CREATE OR REPLACE VIEW movie_file AS SELECT "
                    + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATALOG_COLUMNS) + " FROM rows_now")
        return con.execute(f"WITH {CATALOG_CTES} {sql}").fetchall()

    known = {i for i, in ask(catalog, "SELECT movie_id FROM movies")}
    added = []
    for upload_id, rows in uploads.items():
        for movie_id, title, year in ask(rows, "SELECT movie_id, title, year FROM movies"):
            if movie_id not in known:
                known.add(movie_id)
                added.append((movie_id, upload_id, title, year))
    everything = pd.concat([catalog, *uploads.values()])
    names = [{}, {}]
    for found, link in zip(names, ("genre", "director")):
        for movie_id, name in ask(everything, f"SELECT movie_id, name FROM movie_{link}s JOIN {link}s USING ({link}_id)"):
            found.setdefault(movie_id, []).append(name)
    return sorted((*row, *(sorted(found.get(row[0], [])) for found in names)) for row in added)


def _rows(df):
    return sorted((r.movie_id, r.upload_id, r.title, r.year, r.genres, r.directors) for r in df.collect())


def test_made_up_files(spark, tmp_dir):
    lines = [(u, f"{u}.csv", ",", n, line) for u, text in UPLOADS.items() for n, line in enumerate(text, start=1)]
    normalize_catalog(spark, _catalog(spark), tmp_dir)
    rows = catalog_uploads.movie_file_rows(up.records(spark.createDataFrame(lines, SCHEMA)))
    added = _rows(catalog_uploads.add_movie_files(spark, rows, tmp_dir))
    assert added == [
        (50, 5, "Found", 2002, ["Lost"], ["Di Fay"]),
        (70, 3, "Eel", 2001, ["Crime", "Noir", "Sea"], ["Ann Roe", "Bo Lim"]),
        (80, 5, "Reef", None, [], []),
    ]
    assert added == _expected(_catalog(spark).toPandas(), lines)

    assert _rows(catalog_uploads.add_movie_files(spark, rows, tmp_dir)) == []
    old, once, twice = (read_committed(spark, f"{tmp_dir}/v{n}", [*TABLES, "rejected_rows", "orphan_links"]) for n in (1, 2, 3))
    for name, table in once.items():
        assert sorted(map(str, table.collect())) == sorted(map(str, twice[name].collect()))
    for name in ("genres", "directors"):
        assert old[name].exceptAll(once[name]).isEmpty()
    assert [r.movie_id for r in once["rejected_rows"].collect()] == ["71"]


def test_odd_tables(spark, odd):
    lines = duckdb.sql(f"SELECT upload_id, path, delimiter, line_no, line FROM '{odd}/upload_lines.parquet'").fetchall()
    catalog = duckdb.sql(f"SELECT * FROM '{odd}/movie_file.parquet'").df()
    assert _rows(catalog_uploads.upload_catalog_load(spark, odd)) == _expected(catalog, lines)
