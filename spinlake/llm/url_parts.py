"""Parse URLs into host, path, site, registered domain and suffix with built-in expressions."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.llm.support.columns import ascii_lower

# Common multi-label public suffixes. Every top-level domain is implicitly a suffix.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased authority after the first ``://``, or an empty string."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*+)", 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if the URL lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*+([^?#]*+)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def last_labels(host: Column, n_labels: Column | int) -> Column:
    """Return the last ``n_labels`` labels of a host, or the whole host if it has fewer."""
    return F.call_function("substring_index", host, F.lit("."), -F.lit(n_labels))


def domain_and_suffix(
    site: Column, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> dict[str, Column]:
    """Return a site's registered ``domain`` and public ``suffix`` (empty for IP addresses).

    ``suffixes`` use Public Suffix List syntax: ``*.ck`` makes every direct subdomain of ``ck`` a
    suffix, and ``!www.ck`` is an exception. Exceptions take precedence, then the longest match.
    """
    literals = (rule for rule in suffixes if not rule.startswith(("*.", "!")))
    wildcards = (rule.removeprefix("*.") for rule in suffixes if rule.startswith("*."))
    exceptions = (rule.removeprefix("!") for rule in suffixes if rule.startswith("!"))
    longest_match = F.greatest(
        _longest_suffix_label_count(site, literals),
        _longest_suffix_label_count(site, wildcards) + 1,
    )
    n_labels = F.coalesce(
        _longest_suffix_label_count(site, exceptions) - 1, longest_match, F.lit(1)
    )
    is_ip_address = site.rlike(r"\A(?:[0-9.]++\z|\[)")
    return {
        "domain": F.when(is_ip_address, site).otherwise(
            last_labels(site, n_labels + 1)
        ),
        "suffix": F.when(is_ip_address, "").otherwise(last_labels(site, n_labels)),
    }


def _longest_suffix_label_count(site: Column, suffixes: Iterable[str]) -> Column:
    """Return the label count of the site's longest matching suffix, or null if none matches."""
    by_label_count = defaultdict(list)
    for suffix in suffixes:
        by_label_count[suffix.count(".") + 1].append(suffix)
    matches_longest_first = (
        F.when(last_labels(site, n_labels).isin(by_label_count[n_labels]), n_labels)
        for n_labels in sorted(by_label_count, reverse=True)
    )
    return F.coalesce(*matches_longest_first, F.lit(None).cast("int"))
