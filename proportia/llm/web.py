"""Column expressions that extract the text, declared language and host of web pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

from proportia.functions.columns import ColumnOrName

# Country-level TLDs with one clearly dominant language.
_SUFFIXES_BY_LANGUAGE = {
    "ar": "ae eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au gov ie nz uk us",
    "es": "ar bo cl cu ec es mx pe py uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
    "he": "il",
    "hu": "hu",
    "id": "id",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}
SUFFIX_LANGUAGES = {
    suffix: lang
    for lang, suffixes in _SUFFIXES_BY_LANGUAGE.items()
    for suffix in suffixes.split()
}

# An unclosed element matches to the end of the page, which keeps matching linear-time.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,10};"
)
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)"


def visible_text(html: ColumnOrName) -> Column:
    """Replace the scripts, styles, comments, tags and entities in a page with spaces."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: ColumnOrName) -> Column:
    """Extract the primary subtag of `<html lang>`, else of a Content-Language meta tag, or null."""
    subtag_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    html_pattern = rf"(?i)<html\b[^<>]*?[\s:]lang{subtag_pattern}"
    meta_pattern = (
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{subtag_pattern}"
    )
    matches = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in (html_pattern, meta_pattern)
    ]
    return lower(coalesce(*matches))


def url_host(url: ColumnOrName) -> Column:
    """Extract the host of a URL, excluding user info and port. The scheme is optional."""
    return regexp_extract(url, r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1)


def host_levels(host: ColumnOrName) -> dict[str, Column]:
    """`suffix`, `domain` and `host`, such as co.uk, example.co.uk and www.example.co.uk.

    A name without a suffix, such as a bare source or a numeric address, is its own domain.
    """
    hostname = rtrim(lower(coalesce(host, lit(""))), lit("."))
    domain = nullif(
        regexp_extract(hostname, rf"(?:^|\.)([^.]+\.{_DOMAIN_SUFFIX_PATTERN})$", 1),
        lit(""),
    )
    suffix = regexp_extract(coalesce(domain, lit("")), r"\.(.*)", 1)
    return {"suffix": suffix, "domain": coalesce(domain, hostname), "host": hostname}
