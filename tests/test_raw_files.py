"""Raw rotated log files on disk through the nightly job (lines made up)."""

import os

from accesslens.plans import ingest as ig
from accesslens.sources.rawlog import parse_lines, read_log_files
from accesslens.sources.store import SnapshotStore

GOOD = [
    '192.0.2.1,-,2024-10-20T10:00:00+02:00,GET / HTTP/1.1,200,612,-,"Mozilla/5.0 (X11, Linux)",-',
    '192.0.2.1,-,2024-10-20T10:00:00+02:00,GET / HTTP/1.1,200,612,-,"Mozilla/5.0 (X11, Linux)",-',
    '::1,,2024-10-20T10:00:01+02:00,"GET /q""x HTTP/1.1",404,0,"",curl/8,-',
    '::1,-,2024-10-20T10:00:02+02:00,"G\rET /a H/1",400,10,-,curl/8,-',
]
BAD = [
    '192.0.2.9,-,2024-10-20T11:00:00+02:00,GET /ok HTTP/1.1,200,5,-,curl/8,-',
    '192.0.2.9,-,2024-10-20T11:00:01+02:00,GET /ok HTTP/1.1,99999,5,-,curl/8,-',
]


def _write(folder, site, name, lines):
    os.makedirs(os.path.join(folder, site), exist_ok=True)
    with open(os.path.join(folder, site, name), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_files_to_store(spark, tmp_dir):
    logs = os.path.join(tmp_dir, "logs")
    _write(logs, "blog", "access-n00.log-20241021", GOOD)
    _write(logs, "blog", "access-n01.log-20241021", BAD)
    lines = read_log_files(spark, logs)
    assert {r.file_name for r in lines.select("file_name").distinct().collect()} == {
        "blog/access-n00.log-20241021", "blog/access-n01.log-20241021"}
    parsed = parse_lines(lines).filter("file_name LIKE '%n00%'").collect()
    assert [r.damaged for r in parsed] == [False] * 4
    assert sorted(r.request for r in parsed)[0] == "G\rET /a H/1"
    result = ig.nightly_job(spark, logs, os.path.join(tmp_dir, "store"))
    assert result.rejected_files == ["blog/access-n01.log-20241021"]
    rows = ig.published(SnapshotStore(spark, os.path.join(tmp_dir, "store"))).collect()
    assert len(rows) == 4
    assert {(r.method, r.path) for r in rows} == {("GET", "/"), ("GET", '/q"x'), ("G\rET", "/a")}
    assert {r.http_referer for r in rows if r.path == '/q"x'} == {None}
