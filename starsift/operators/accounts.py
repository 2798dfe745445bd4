"""Entity resolution: group a company's domains into one account so sales contacts it once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    lower,
    regexp_replace,
    rtrim,
    zeroifnull,
)

from starsift.functions.reviews import has_domain
from starsift.functions.text import fold, strip
from starsift.operators.components import with_component
from starsift.operators.joins import lookup


def normalise_host(domain: Column) -> Column:
    """Lowercase a raw domain and strip its scheme, ``www.`` prefix and trailing slashes."""
    host = regexp_replace(strip(lower(domain)), r"\A(?:https?://)?(?:www\.)?", "")
    return rtrim(host, lit("/"))


def resolve_accounts(leads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Group lead domains into accounts, matching transitively on host or company name.

    Each domain is linked only to the minimum domain with the same host or name. This yields the
    same connected components as linking all pairs, with at most two edges per lead.
    """
    identifiers = create_map(
        lit("host"), normalise_host(col("domain")), lit("name"), fold("company_name")
    )
    match_keys = (
        leads.select("domain", explode(identifiers))
        .filter(col("value") != "")
        .distinct()
    )
    anchors = match_keys.groupBy("key", "value").agg(F.min("domain").alias("anchor"))
    edges = lookup(match_keys, anchors, ["key", "value"]).select("domain", "anchor")

    review_counts = reviews.groupBy("domain").agg(count("*").alias("reviews"))
    members = with_component(
        leads.select("domain").distinct(), "domain", edges, "account"
    )
    accounts = (
        members.join(review_counts, "domain", "left")
        .groupBy("account")
        .agg(
            count("*").alias("account_domains"),
            zeroifnull(F.sum("reviews")).alias("account_reviews"),
        )
    )
    return lookup(members, accounts, ["account"])


def find_orphan_domains(leads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviewed domains missing from ``leads``, with the lead sharing their host, if any.

    A non-null ``lead_domain`` indicates a spelling mismatch that stops reviews from joining to
    their merchant. A null one indicates a merchant that sales doesn't know yet.
    """
    host = normalise_host(col("domain")).alias("host")
    counts = (
        reviews.filter(has_domain()).groupBy("domain").agg(count("*").alias("reviews"))
    )
    orphans = counts.join(leads.select("domain").distinct(), "domain", "left_anti")
    leads_by_host = leads.groupBy(host).agg(F.min("domain").alias("lead_domain"))
    non_empty_hosts = leads_by_host.filter(col("host") != "")
    return lookup(orphans.select("*", host), non_empty_hosts, ["host"], "left").drop(
        "host"
    )
