"""Regex patterns for candidate secrets, and the features a random forest uses to classify them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfit.llm.expressions import count_matched_chars, let

_PASSWORD_KEYWORD = r"pass(?:word|wd|phrase)?|pwd|secret"
_SECRET_KEYWORD = rf"{_PASSWORD_KEYWORD}|token|key|credentials?|auth|bearer"

# Prefixes that mark a value as a secret: an assignment, a CLI option or an opening XML tag.
_OPTIONAL_WHITESPACE = r"[ \t]{0,24}"
_ASSIGNMENT = rf"""["']?\]?{_OPTIONAL_WHITESPACE}(?:=>|:=|[=:]){_OPTIONAL_WHITESPACE}"""
_SECRET_CLI_OPTION = (
    rf"--[\w-]{{0,24}}(?i:{_SECRET_KEYWORD})[ \t]{_OPTIONAL_WHITESPACE}"
)
_SECRET_NAME_PREFIX = rf"(?:(?i:{_SECRET_KEYWORD}){_ASSIGNMENT}|{_SECRET_CLI_OPTION})"
_SECRET_XML_TAG = rf"<[\w:.-]{{0,24}}(?i:{_SECRET_KEYWORD})>"

# A match must not consume the next assignment, as in ``env: token=...`` or ``?page=1&token=...``.
_NOT_SECRET_NAME = rf"(?![\w.-]{{0,40}}?(?i:{_SECRET_KEYWORD})=[^=\s])"
_NOT_PARAMETER = r"(?![?&,;][\w.-]++=)"

# These patterns deliberately favour recall; the classifier filters out false positives.
_PEM_BOUNDARY = r"-----{} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_PEM_BASE64 = r"[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?![ \t]*+[\w.,])"
_PEM_BODY = rf"(?:(?:\s|\\[rn])++(?:[\w-]++: [^\n\\]*+|{_PEM_BASE64}))*+"
_PRIVATE_KEY = r"{}(?:(?:[^-]++|-(?!----))*+{}|{})".format(
    _PEM_BOUNDARY.format("BEGIN"), _PEM_BOUNDARY.format("END"), _PEM_BODY
)
_JWT = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
_URL_PASSWORD = r"(?<=\w:)(?!//|\d++/)[^\s:@]++(?=@)"
_ENCLOSED_VALUE = "|".join(
    [
        *(
            rf"(?<={q})(?<={_SECRET_NAME_PREFIX}{q})(?:[^{q}\\\n]|\\.)++(?={q})"
            for q in "\"'`"
        ),
        rf"(?<=>)(?<={_SECRET_XML_TAG})[^<\n]++(?=</)",
    ]
)
_NAMED_VALUE = (
    # The first two lookbehinds reject ordinary words far more cheaply than the third.
    rf"(?<=[=:> \t])(?<![a-z,.] (?<!(?i:{_SECRET_KEYWORD}) ))(?<={_SECRET_NAME_PREFIX})"
    rf"(?![=:>]|--){_NOT_SECRET_NAME}"
    rf"""(?:{_NOT_PARAMETER}[^\s"'`.,;]|{_NOT_PARAMETER}[.,;]++(?=[^\s"'`]))++"""
)
_ASSIGNED_VALUE = (
    rf"""(?<=[=:] ?["']?)(?![\w+]++://){_NOT_SECRET_NAME}(?![=:/>])"""
    rf"""(?:{_NOT_PARAMETER}[^\s"',;]){{6,}}?(?<!\.)(?=\.*+(?!{_NOT_PARAMETER}[^\s"',;]))"""
)
_LONG_TOKEN = (
    r"(?<![_+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z])|A[KS]IA)"
    r"""[\w+/-]++(?:={1,2}(?![\w"']))?"""
)
_KINDS = (
    _PRIVATE_KEY,
    _ENCLOSED_VALUE,
    _JWT,
    _URL_PASSWORD,
    _NAMED_VALUE,
    _ASSIGNED_VALUE,
)
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{'|'.join(_KINDS)}|{_LONG_TOKEN})"

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 64

# Documented prefixes of common credential formats.
_KNOWN_FORMAT = (
    r"^(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk[-_]|AIza|eyJ"
    rf"|{_PEM_BOUNDARY.format('BEGIN')}(?s:.*?)[A-Za-z0-9+/]{{16}})"
)

# Words that are common in placeholders, identifiers and prose but rare in generated credentials.
_COMMON_WORDS = """
    about access account action admin after application auth before build cache change class client
    config connect content control create data default demo development disabled document dummy
    enabled environ error event example factory fake false field file form from function handler
    header here hidden home http image index info insert item key line list load local manager
    message module name none null number object option page pass path placeholder print process
    project public read redacted release replace request required response sample secret server
    service setting source static string system template test text that this time todo token true
    type undefined update user util value version view with word write xxx your
""".split()

_NON_SECRET_KEYWORD = r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|id|version|public|example|sample"
_ASSIGNMENT_PREFIX = r"""["']?\]?[ \t]*(?:=>|:=|[=:> ])[ \t]*["'`]?$"""

# An identifier or number with optional attribute access, which may be called, indexed or end an
# argument list.
_CODE_EXPRESSION = r"^[(\[{*&!~-]*+(?:[A-Za-z_]++\d?|\d{1,3}|)(?:\.[A-Za-z_]\w*+)*+(?:[(\[].*|[)\]}:]*+)$"
_SAMPLE_PATH = r"test|spec|fixture|mock|example|sample|docs?/|readme|\.md$|\.lock$"
_CONFIG_PATH = (
    r"\.env|conf|settings|secret|credential|deploy|\.(?:ya?ml|ini|properties|pem)$"
)


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build an array of double features from a candidate, its context and its file path."""
    length = F.greatest(F.length(value), F.lit(1))
    context = F.concat_ws(" ", before, after)
    common_words_pattern = "|".join(sorted(_COMMON_WORDS, key=len, reverse=True))

    def char_fraction(pattern: str) -> Column:
        return count_matched_chars(value, pattern) / length

    def transition_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = [
        length,
        # Character transitions: letter/digit, lowercase to uppercase, alphanumeric to symbol, and
        # repeated or consecutive character codes.
        transition_rate(r"\p{L}(?=\d)|\d(?=\p{L})"),
        transition_rate(r"\p{Ll}(?=\p{Lu})"),
        transition_rate(r"[\p{L}\d](?=[^\p{L}\d])"),
        _count_sequential_chars(value) / length,
        char_fraction(r"\d+"),
        char_fraction(r"[^0-9a-fA-F]+"),
        value.rlike(_KNOWN_FORMAT),
        value.rlike(_CODE_EXPRESSION),
        char_fraction(r" +"),
        # Dictionary coverage.
        char_fraction(f"(?i){common_words_pattern}"),
        # File path features.
        path.rlike(f"(?i){_SAMPLE_PATH}"),
        path.rlike(f"(?i){_CONFIG_PATH}"),
        # Context features: what directly surrounds the candidate, and any keywords nearby.
        before.rlike(f"(?i)(?:{_SECRET_KEYWORD})(?: is)?{_ASSIGNMENT_PREFIX}"),
        before.rlike(f"(?i)(?:{_PASSWORD_KEYWORD}){_ASSIGNMENT_PREFIX}"),
        before.rlike(rf"(?i)(?<![a-z])(?:{_NON_SECRET_KEYWORD}){_ASSIGNMENT_PREFIX}"),
        before.rlike("""["'`>]$""") & after.rlike("""^["'`<]"""),
        before.rlike(r"://[^\s/:]+:$") & after.startswith("@"),
        context.rlike(rf"(?i)(?<![a-z])(?:{_SECRET_KEYWORD})(?![a-z])"),
        context.rlike(rf"(?i)(?<![a-z])(?:{_NON_SECRET_KEYWORD})(?![a-z])"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _count_sequential_chars(value: Column) -> Column:
    """Count characters that repeat or increment the previous one, as in ``aaaa`` or ``1234``."""
    char_codes = F.transform(F.split(value, ""), lambda char: F.ascii(char))
    return let(
        char_codes,
        lambda codes: F.size(
            F.filter(codes, lambda code, i: (code - F.get(codes, i - 1)).between(0, 1))
        ),
    )
