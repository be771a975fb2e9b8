"""Referring host and social network of a referrer URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL with a scheme; group 2 is the host (user info in group 1 is skipped, the port
# and everything after the host are not part of it).
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([A-Za-z0-9._-]+)"

DIRECT = "(direct)"
INVALID = "(invalid)"

# Social networks and their domains; a host belongs to a network when it equals a
# domain or ends with "." plus the domain.
SOCIAL_NETWORKS = [
    ("Friendbook", ["friendbook.example"]),
    ("Chirpline", ["chirpline.example", "chl.example"]),
    ("Linkwork", ["linkwork.example"]),
    ("Threadit", ["threadit.example"]),
    ("Pinwall", ["pinwall.example"]),
    ("Vidtube", ["vidtube.example"]),
]


def referrer_host(ref: Column) -> Column:
    """Lower-cased host; ``(direct)`` for null or empty, ``(invalid)`` without a URL."""
    return (F.when(ref.isNull() | (ref == ""), F.lit(DIRECT))
            .when(ref.rlike(URL_HOST_PATTERN),
                  F.lower(F.regexp_extract(ref, URL_HOST_PATTERN, 2)))
            .otherwise(F.lit(INVALID)))


def social_network(host: Column, networks=SOCIAL_NETWORKS) -> Column:
    """The network whose domain the host equals or ends in, else null."""
    expr = None
    for name, domains in networks:
        cond = None
        for d in domains:
            c = (host == d) | host.endswith("." + d)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")
