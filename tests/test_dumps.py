"""MySQL dumps: written, parsed and landed."""

import os
from datetime import date, datetime

import pytest
from tessera.sources import dumps
from tessera.sources.tables import load

# Made-up texts that try to break out of their quotes.
TEXTS = [None, "", "NULL", "null", "it's", "''", "\\", "\\'", "a\\nb", "a\nb", "\r\n", " \t x\t ", "a;\nINSERT INTO `t` VALUES (1);", "(1,'x'),(2", "ź ğ Ж 🎬", "\x00\x1a\b%_", "-- no", '"q"', "a,b"]


def test_broken_statements_are_refused():
    schemas = {"t": dumps.StructType.fromDDL("a int, b string")}
    assert dumps.parse_insert("SET x = 1", schemas) is None
    for broken in ("INSERT INTO `t` VALUES (1,'a", "INSERT INTO `t` VALUES (1,'a'),(2)"):
        with pytest.raises(ValueError):
            dumps.parse_insert(broken, schemas)
