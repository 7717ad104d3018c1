"""Lake paths: ``year=YYYY/month=MM/day=DD/zone=Z/batch_<ms>.json`` under a root."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def directory(path: Column) -> Column:
    """file_path up to its last '/' (without the slash); '' for a bare file name."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def path_part(path: Column, key: str) -> Column:
    """Value of a ``key=value`` directory component, NULL where absent."""
    v = F.regexp_extract(path, rf"(?:^|/){key}=([^/]*)/", 1)
    has = path.rlike(rf"(?:^|/){key}=[^/]*/")
    return F.when(has, v)


def under_hidden_directory(path: Column) -> Column:
    """True for paths under a directory whose name starts with '_' (rejects, temp files)."""
    return path.rlike(r"(?:^|/)_[^/]*/")


def zone_directory(zone: Column) -> Column:
    """Path-safe zone: every '/' and every space replaced by '_'."""
    return F.translate(zone, "/ ", "__")
