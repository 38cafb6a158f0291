"""Text files and archives read on small made-up files."""

from __future__ import annotations

import zipfile

from abatekit.sources import archives, text


def test_rejected_lines_keep_their_numbers(spark, tmp_path):
    """Blank lines, several file splits, Windows line ends and Latin-1 letters."""
    good = [f"{i}\tcaf\u00e9 {i}" for i in range(400)]
    lines = ["id\tname", "", *good[:150], "", " ", "x\tbad", *good[150:], "y\tbad", ""]
    (tmp_path / "a.txt").write_bytes("\r\n".join(lines).encode("latin-1"))
    (tmp_path / "b.txt").write_bytes("id\tname\n\nz\tbad\n407\n8\tb\textra\n".encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        schema = spark.createDataFrame([], "id int, name string").schema
        rows, rejects = text.read_report_text(spark, str(tmp_path), schema)
        rows, rejects = rows.collect(), rejects.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.id, r.name) for r in rows if r.line_ok) == sorted([*((i, f"caf\u00e9 {i}") for i in range(400)), (407, None)])
    assert [tuple(r) for r in rows if not r.line_ok] == [(8, "b", False)]
    found = {(r.file.rsplit("/", 1)[1], r.line_number, r.column, r.line) for r in rejects}
    assert found == {("a.txt", lines.index("x\tbad") + 1, "id", "x\tbad"), ("a.txt", lines.index("y\tbad") + 1, "id", "y\tbad"),
                     ("b.txt", 3, "id", "z\tbad")}


def test_archive_lines_come_in_batches(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("US_1a_1999.txt", "".join(f"{i}\n" for i in range(25)))
        z.writestr("readme.txt", "made up for the test\n")
        z.writestr("US_2b_2001.txt", "")
    lines = archives.scan_zip_members(spark, f"{tmp_path}/*.zip", batch_lines=10).collect()
    assert sorted((r.kind, r.year, r.line_number, r.line) for r in lines) == [("1a", 1999, i + 1, str(i)) for i in range(25)]


def test_lines_are_numbered_where_they_are(spark, tmp_path, capfd):
    from abatekit.sources.text import line_numbers, read_lines

    (tmp_path / "a.txt").write_text("one\ntwo\n\nfour\n")
    lines = read_lines(spark, f"{tmp_path}/*.txt")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files of many gigabytes
    try:
        got = line_numbers(lines, lines)
        got.explain()
        assert {(r.line_number, r.line) for r in got.collect()} == {(1, "one"), (2, "two"), (3, ""), (4, "four")}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capfd.readouterr().out
