"""Tests for continent lookup parsing against Python's CSV reader, using randomly generated lines."""

import csv
import io
from random import Random

from reelmart.schema import CONTINENT_CSV
from reelmart.sources.continent_file import parse_lookup, read_lookup, write_lines
from tests.builders import make_df


def _random_line(rng: Random) -> str:
    fields = [
        "".join(rng.choices('ab"",\\ \t#;\'éß\u00a0', k=rng.randrange(5)))
        for _ in range(rng.randrange(6))
    ]
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def test_parse_lookup_and_read_lookup_match_python_csv_reader(spark, tmp_path):
    rng = Random(4)
    lines = ['"continent",spare,iso_3166_1', *(_random_line(rng) for _ in range(5000))]
    expected = []
    for fields in csv.reader(lines[1:]):
        continent, _, code = (field.strip() for field in [*fields, "", "", ""][:3])
        expected.append((code.upper(), continent, bool(code and continent)))

    lines_df = make_df(spark, CONTINENT_CSV, enumerate(lines))
    write_lines(lines_df, str(tmp_path / "file"))
    for lookup in (parse_lookup(lines_df), read_lookup(spark, tmp_path / "file")):
        assert [row[1:] for row in lookup.orderBy("line_no").collect()] == expected
