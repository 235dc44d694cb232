"""Record parsing edge cases, strict mode and the message-queue adapter."""

import datetime as dt

import pytest
from eventlens.sources.access_log import split_access_lines

# Lines made up for the test, including malformed ones.
ORDER_LINES = [
    (1, "12,create,,5"),
    (2, "12,pay,tx9,7"),
    (3, "12,pay,tx9"),
    (4, "x1,pay,tx9,7"),
    (5, "13,pay,tx9,9223372036854775808"),
    (6, "13,pay,tx9,7\r"),
    (7, " 13,pay,tx9,7"),
    (8, ""),
]


def test_access_time_is_strict(spark):
    # Lines made up for the test.
    rows = [(1, "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a"),
            (2, "10.0.0.1 - - 17/May/2015:10:05:03 +0000 GET /a"),
            (3, "10.0.0.1 - - 32/05/2015:10:05:03 +0000 GET /a"),
            (4, "10.0.0.1 - - 29/02/2015:10:05:03 +0000 GET /a"),
            (5, "10.0.0.1 - - 29/02/2016:23:59:59 +0000 GET /a extra"),
            (6, "10.0.0.1 - - 17/05/2015:24:00:00 +0000 GET /a"),
            (7, "10.0.0.1 -  - 17/05/2015:10:05:03 +0000 GET /a"),
            (8, "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET")]
    out = {r.seq: (r.time_sec, r.reason)
           for r in split_access_lines(spark.createDataFrame(rows, "seq long, line string")).collect()}
    assert out[1] == (1431857103, None)
    assert out[5] == (1456790399, None)
    assert out[2][1] == out[3][1] == out[4][1] == out[6][1] == out[7][1] == "bad_time"
    assert out[8] == (None, "too_few_tokens")
