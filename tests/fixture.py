"""A hand-made catalogue whose every row exercises one rule of the jobs.

All titles, people and ratings here are made up for the tests.  Cells are
raw dump fields: ``\\N`` is NULL and an empty cell is an empty string.
"""

from __future__ import annotations

from pathlib import Path

BASICS = [
    ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
     "runtimeMinutes", "genres"],
    ["tt01", "movie", "Alpha", "Alpha", "0", "1994", "\\N", "100", "Drama,Crime"],
    ["tt02", "movie", '"Beta', "Beta", "0", "1994", "\\N", "90", "Drama"],
    ["tt03", "tvSeries", "Gamma", "Gamma", "0", "1999", "2004", "45", "Comedy"],
    ["tt04", "tvSeries", "Delta", "Delta", "0", "2001", "2003", "30", "Comedy,Action"],
    ["tt05", "movie", "\\N", "Epsilon", "1", "2001", "\\N", "\\N", "\\N"],
    ["tt06", "short", "Zeta", "Zeta", "0", "\\N", "\\N", "10", "Drama"],
    ["tt07", "movie", "Eta", "Eta", "0", "2010", "\\N", "80", ""],
    ["tt08", "movie", "Theta", "Theta", "0", "2015", "\\N", "95", "Horror"],
]

RATINGS = [
    ["tconst", "averageRating", "numVotes"],
    ["tt01", "8.5", "1000"],
    ["tt02", "8.5", "5"],
    ["tt03", "7.0", "300"],
    ["tt04", "6.1", "50"],
    ["tt05", "9.9", "7"],
    ["tt06", "5.0", "12"],
    ["tt08", "4.2", "20"],
    ["tt99", "9.0", "10"],
]

PRINCIPALS = [
    ["tconst", "ordering", "nconst", "category", "job", "characters"],
    ["tt01", "1", "nm01", "actor", "\\N", '["Sam"]'],
    ["tt01", "2", "nm02", "actress", "\\N", "\\N"],
    ["tt01", "3", "nm01", "self", "\\N", "\\N"],
    ["tt01", "4", "nm06", "director", "\\N", "\\N"],
    ["tt02", "1", "nm01", "actor", "\\N", "\\N"],
    ["tt02", "2", "nm02", "actress", "\\N", "\\N"],
    ["tt03", "1", "nm03", "actor", "\\N", "\\N"],
    ["tt03", "2", "nm04", "self", "\\N", "\\N"],
    ["tt04", "1", "nm03", "actor", "\\N", "\\N"],
    ["tt04", "2", "nm09", "actor", "\\N", "\\N"],
    ["tt06", "1", "nm02", "actress", "\\N", "\\N"],
    ["tt07", "1", "nm05", "actress", "\\N", "\\N"],
    ["tt07", "2", "nm01", "actor", "\\N", "\\N"],
    ["tt08", "1", "nm07", "actor", "\\N", "\\N"],
    ["tt99", "1", "nm04", "self", "\\N", "\\N"],
]

NAMES = [
    ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
    ["nm01", "Ana", "1950", "\\N", "actor,writer", "tt01,tt02"],
    ["nm02", "Bo", "1955", "2010", "actress", "tt01"],
    ["nm03", "Cy", "\\N", "2015", "actor", "\\N"],
    ["nm04", "Di", "1905", "1999", "\\N", "tt03"],
    ["nm05", "Ana", "1958", "\\N", "actress", "tt07"],
    ["nm06", "Fay", "1951", "\\N", "director", "tt01"],
    ["nm07", "Gus", "1980", "\\N", "actor", "tt08"],
    ["nm08", "Hal", "1970", "\\N", "", "\\N"],
]

DUMPS = {"basics": BASICS, "ratings": RATINGS, "principals": PRINCIPALS, "name": NAMES}


def write_dumps(root: Path, dumps: dict[str, list[list[str]]] = DUMPS) -> Path:
    """Write each dump as ``<root>/<folder>/part-0.tsv``, header first."""
    for folder, rows in dumps.items():
        (root / folder).mkdir(parents=True, exist_ok=True)
        text = "\n".join("\t".join(row) for row in rows) + "\n"
        (root / folder / "part-0.tsv").write_text(text)
    return root
