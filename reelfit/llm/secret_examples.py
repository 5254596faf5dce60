"""Synthetic labelled findings to bootstrap the classifier until reviewed findings are available.

All credentials are randomly generated in documented formats; none is real. The negative examples
are common scanner false positives: checksums, ids, code, paths and placeholders.
"""

from __future__ import annotations

import base64
import uuid
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from textwrap import wrap

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.literals import create_literal_df
from reelfit.llm.secret_candidates import CONTEXT_CHARS

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits

_FILLER_WORDS = """the of and to in is that for with on as it be by we from this then run see when new open
    light river morning green table under between however international responsibility""".split()
_LONG_WORDS = [word for word in _FILLER_WORDS if len(word) > 4]
_IDENTIFIER_PARTS = (
    """user request handler default config manager service client response cache factory
    load update string buffer render widget account""".split()
)
_SECRET_NAMES = (
    """password passwd pwd db_password secret client_secret secret_key token auth_token
    access_token api_key apikey aws_secret_access_key credentials""".split()
)
_NON_SECRET_NAMES = (
    "sha1 sha256 md5 hash digest checksum commit revision etag uuid user_id".split()
)
_PLACEHOLDERS = (
    """changeme your_api_key_here YOUR_TOKEN_HERE <your-password> ${DB_PASSWORD}
    $API_TOKEN {{secret}} xxxxxxxxxxxxxxxx ******** REDACTED placeholder example-key dummy_secret
    undefined required os.environ[ process.env.API_KEY settings.SECRET_KEY get_token() self.password
    0000000000000000 0123456789abcdef abcdefghijklmnop""".split()
)
_PASSWORD_NAMES = "password passwd passphrase pwd db_password secret".split()
_PROMPTS = [
    "Enter your password",
    "password required",
    "invalid token",
    "your secret here",
    "none",
]

# Templates for assignments, and for code expressions that can appear in place of a literal value.
_ASSIGNMENT_TEMPLATES = [
    *2 * ["{}={}", "{} = {}", "{}: {}"],
    *["{} =  {}", "{}\t=\t{}", "{} => {}", "{} := {}", "--{} {}"],
]
_ENCLOSED_TEMPLATES = [
    '{}="{}"',
    '{} = "{}"',
    "'{}': '{}'",
    "'{}' => '{}'",
    '--{} "{}"',
    "<{0}>{1}</{0}>",
]
_EXPRESSION_TEMPLATES = """{0} {0} {0}) {0}): {0}.{1} {0}.{1}) self.{0} self._{0}_{1} {0}() {0}({1}) {0}[{1}]
    {0}[0] {0}.{1}( {0}_{1}({0}.{1}) {0}.get({1}) ({0} _{0}2 lambda None None) True 0 -1 32 [] {{}}
    %s {{{0}}} ${0}""".split()

_GENERIC_PATHS = [
    "",
    "",
    "web",
    "forum/post",
    "src/main.py",
    "lib/client.js",
    "notes.txt",
]
_CONFIG_PATHS = [".env", "config/production.yml", "app/settings.py", "deploy/run.sh"]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/start.js",
    "package.lock",
]


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    rng = Random(seed)
    records = (_generate_finding(rng, is_secret=i % 2 == 0) for i in range(n_findings))
    return create_literal_df(spark, records, FINDINGS_SCHEMA)


def _generate_finding(rng: Random, is_secret: bool) -> dict[str, str | bool]:
    prefix, value, suffix = (
        _generate_secret(rng) if is_secret else _generate_non_secret(rng)
    )
    # Both classes can have any path, but secrets are more common in config files than in samples.
    likely_paths = _CONFIG_PATHS if is_secret else _SAMPLE_PATHS
    return {
        "value": value,
        "before": f"{_generate_filler_text(rng)} {prefix}"[-CONTEXT_CHARS:],
        "after": f"{suffix} {_generate_filler_text(rng)}"[:CONTEXT_CHARS],
        "path": rng.choice(
            3 * _GENERIC_PATHS + _CONFIG_PATHS + _SAMPLE_PATHS + 2 * likely_paths
        ),
        "is_secret": is_secret,
    }


def _generate_secret(rng: Random) -> tuple[str, str, str]:
    """Generate a credential as ``(prefix, value, suffix)``."""
    draw = rng.random()
    if draw < 0.3:
        value = (
            _generate_private_key(rng)
            if rng.random() < 0.25
            else _generate_known_format_token(rng)
        )
        return (
            ("", value, "")
            if draw < 0.2
            else _generate_assignment(rng, _SECRET_NAMES, value)
        )
    value = (
        _generate_opaque_token(rng) if rng.random() < 0.6 else _generate_password(rng)
    )
    if draw < 0.38:
        return (
            f"{rng.choice(['postgres', 'https'])}://admin:",
            value,
            "@host.example.com/main",
        )
    if draw < 0.46:
        return (
            rng.choice(["Authorization: Bearer ", "my token is "]),
            _generate_opaque_token(rng),
            "",
        )
    if draw < 0.56:
        passphrase = rng.choice("  -").join(
            _generate_word(rng) for _ in range(rng.randint(1, 6))
        )
        return _generate_assignment(
            rng, _PASSWORD_NAMES, passphrase, _ENCLOSED_TEMPLATES
        )
    return _generate_assignment(rng, _SECRET_NAMES, value)


def _generate_non_secret(rng: Random) -> tuple[str, str, str]:
    """Generate a false positive as ``(prefix, value, suffix)``."""
    if rng.random() < 0.3:
        return _generate_code_assignment(rng)
    draw = rng.random()
    if draw < 0.25:
        mask = rng.choice("xX0") * rng.randint(16, 36)
        masked_token = rng.choice(["AKIA", "ghp_", "sk-"]) + mask
        value = rng.choice(
            [
                *_PLACEHOLDERS,
                *4 * [masked_token, _generate_identifier(rng)],
                *_IDENTIFIER_PARTS,
            ]
        )
        return _generate_assignment(rng, _SECRET_NAMES, value)
    if draw < 0.45:
        return _generate_assignment(rng, _NON_SECRET_NAMES, _generate_opaque_token(rng))
    value = rng.choice(
        [
            _generate_opaque_token(rng),
            _generate_opaque_token(rng),
            _generate_identifier(rng),
            _random_string(rng, digits, rng.randint(6, 20)),
            "/".join(rng.sample(_IDENTIFIER_PARTS + ["v2", "2021"], 4)),
            "".join(rng.sample(_FILLER_WORDS, rng.randint(2, 5))),
        ]
    )
    return (
        ("", value, "")
        if draw < 0.8
        else _generate_assignment(rng, _IDENTIFIER_PARTS + _FILLER_WORDS, value)
    )


def _generate_code_assignment(rng: Random) -> tuple[str, str, str]:
    """Generate code assigning an expression, label or prompt to a name like ``key`` or ``token``."""
    words = [
        rng.choice([_generate_word(rng), *_IDENTIFIER_PARTS[:2]]) for _ in range(2)
    ]
    draw = rng.random()
    if draw < 0.15:
        # Versioned class names mix case and digits much like passwords do.
        class_name = f"{words[0][:2].upper()}v{rng.randint(1, 64)}{words[1].title()}"
        return _generate_assignment(
            rng,
            _IDENTIFIER_PARTS,
            class_name + rng.choice(["", "("]),
            _ASSIGNMENT_TEMPLATES,
        )
    if draw < 0.7:
        value = rng.choice(_EXPRESSION_TEMPLATES).format(*words)
        return _generate_assignment(
            rng,
            [*_SECRET_NAMES, *6 * ["key"], *_IDENTIFIER_PARTS],
            value,
            _ASSIGNMENT_TEMPLATES,
        )
    if draw < 0.9:
        label = rng.choice(" _-.").join(words[: rng.randint(1, 2)])
        return _generate_assignment(
            rng,
            ["key", "token", "auth", *_IDENTIFIER_PARTS[:3]],
            label,
            _ENCLOSED_TEMPLATES,
        )
    return _generate_assignment(
        rng, _SECRET_NAMES, rng.choice(_PROMPTS), _ENCLOSED_TEMPLATES
    )


def _generate_known_format_token(rng: Random) -> str:
    def random_alnum(length: int) -> str:
        return _random_string(rng, _ALPHANUMERIC, length)

    return rng.choice(
        [
            "AKIA" + _random_string(rng, ascii_uppercase + digits, 16),
            "ASIA" + _random_string(rng, ascii_uppercase + "234567", 16),
            "ghp_" + random_alnum(36),
            "glpat-" + random_alnum(20),
            f"xoxb-{_random_string(rng, digits, 12)}-{random_alnum(24)}",
            "sk_live_" + random_alnum(24),
            "sk-" + random_alnum(rng.choice([32, 48])),
            "AIza" + random_alnum(35),
            f"eyJ{random_alnum(33)}.eyJ{random_alnum(60)}.{random_alnum(43)}",
        ]
    )


def _generate_private_key(rng: Random) -> str:
    """Generate an ASCII-armoured private key that may have a header field or be truncated."""
    key_type = rng.choice(["PRIVATE KEY", "EC PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
    body = _random_string(rng, _ALPHANUMERIC + "+/", rng.choice([32, 64, 160, 400]))
    lines = [
        f"-----BEGIN {key_type}-----",
        *rng.choice([[], [f"Comment: {_generate_word(rng)}", ""]]),
    ]
    lines += [*wrap(body, 64), *rng.choice([[], [f"-----END {key_type}-----"]])]
    return "\n".join(lines)


def _generate_opaque_token(rng: Random) -> str:
    """Generate a random string that could be a secret or a checksum, depending on context."""
    length = rng.choice([16, 20, 24, 32, 40, 64])
    return rng.choice(
        [
            _random_string(rng, _HEX, length),
            _random_string(rng, _HEX, length).upper(),
            _random_string(rng, _ALPHANUMERIC, length),
            base64.b64encode(rng.randbytes(length)).decode(),
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    )


def _generate_password(rng: Random) -> str:
    if rng.random() < 0.2:
        word = rng.choice(_LONG_WORDS).title()
        return f"{word}{rng.randint(1, 2030)}{rng.choice('!#_1')}"
    alphabets = [
        _HEX,
        ascii_lowercase + digits,
        _ALPHANUMERIC,
        _ALPHANUMERIC + "!#%*@,;.(",
    ]
    return _random_string(rng, rng.choice(alphabets), rng.randint(4, 18))


def _generate_word(rng: Random) -> str:
    """Generate a pronounceable pseudo-word."""
    n_syllables = rng.randint(1, 3)
    letter_groups = n_syllables * ["bcdfghklmnprstvw", "aeiou"] + ["lmnrst"]
    return "".join(map(rng.choice, letter_groups))


def _generate_identifier(rng: Random) -> str:
    parts = rng.sample(_IDENTIFIER_PARTS, rng.randint(2, 4))
    camel_case = parts[0] + "".join(part.title() for part in parts[1:])
    return rng.choice(
        [camel_case, camel_case + "V2", "_".join(parts), "_".join(parts).upper()]
    )


def _generate_assignment(
    rng: Random,
    names: list[str],
    value: str,
    templates: list[str] = _ASSIGNMENT_TEMPLATES + _ENCLOSED_TEMPLATES,
) -> tuple[str, str, str]:
    name = rng.choice(names)
    template = rng.choice(templates)
    prefix, suffix = template.format(rng.choice([name, name.upper()]), "\0").split("\0")
    return prefix, value, suffix


def _generate_filler_text(rng: Random) -> str:
    """Generate a few filler words, occasionally including an unrelated keyword as noise."""
    return " ".join(
        rng.choices(20 * _FILLER_WORDS + _SECRET_NAMES + _NON_SECRET_NAMES, k=8)
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
