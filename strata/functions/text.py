"""Text cleaning and code decoding.

Conventions used throughout:

* *trim* removes leading and trailing U+0020 spaces only; non-breaking spaces, tabs and
  carriage returns stay (they are data-quality findings, not padding);
* *len* is the character count ignoring trailing spaces, the length a fixed-width
  source system reports;
* *clean* removes every CR and LF and then trims spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(c, F.lit(" "))


def rtrim_spaces(c: Column) -> Column:
    return F.rtrim(c, F.lit(" "))


def visible_len(c: Column) -> Column:
    """Character count ignoring trailing spaces; CR counts as a character."""
    return F.length(rtrim_spaces(c))


def strip_control_chars(c: Column) -> Column:
    """Remove every carriage return and line feed."""
    return F.translate(c, "\r\n", "")


def clean_text(c: Column) -> Column:
    """Remove CR and LF anywhere, then trim spaces."""
    return trim_spaces(strip_control_chars(c))


def map_codes(key: Column, mapping: Mapping[str, Iterable[str]],
              default: str | Column = NOT_AVAILABLE) -> Column:
    """Decode ``key`` to the first label whose list of codes contains it.

    ``mapping`` is ordered: label -> accepted codes. Anything else, NULL included,
    becomes ``default``.
    """
    expr = None
    for label, codes in mapping.items():
        codes = list(codes)
        cond = key == codes[0] if len(codes) == 1 else key.isin(codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def upper_trim(c: Column) -> Column:
    return F.upper(trim_spaces(c))


# Code lists of the CRM and ERP source systems, in the order the rules test them.
MARITAL_STATUS_CODES = {"Married": ["M"], "Single": ["S"]}
CRM_GENDER_CODES = {"Female": ["F"], "Male": ["M"]}
PRODUCT_LINE_CODES = {"Touring": ["T"], "Mountain": ["M"], "Road": ["R"],
                      "Other Sales": ["S"]}
ERP_GENDER_CODES = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}


def decode_marital_status(c: Column) -> Column:
    """M -> Married, S -> Single on the upper-cased, space-trimmed code; else n/a."""
    return map_codes(upper_trim(c), MARITAL_STATUS_CODES)


def decode_gender(c: Column) -> Column:
    """F -> Female, M -> Male on the upper-cased, space-trimmed code; else n/a."""
    return map_codes(upper_trim(c), CRM_GENDER_CODES)


def decode_product_line(c: Column) -> Column:
    """T Touring, M Mountain, R Road, S Other Sales; else n/a."""
    return map_codes(upper_trim(c), PRODUCT_LINE_CODES)


def normalize_gender(c: Column) -> Column:
    """ERP gender: F/FEMALE -> Female, M/MALE -> Male after removing CR/LF; else n/a."""
    return map_codes(F.upper(clean_text(c)), ERP_GENDER_CODES)


def split_product_key(c: Column) -> tuple[Column, Column]:
    """Split a product key into (category id, product number).

    The category id is the first five characters. The product number is the text
    after the second dash, or the whole key when it has fewer than two dashes (the
    second-dash position is then 0 and the substring starts at 1).
    """
    first = F.call_function("position", F.lit("-"), c)
    second = F.call_function("position", F.lit("-"), c, first + 1)
    return F.left(c, F.lit(5)), F.substr(c, second + 1)


def hyphenate_name(c: Column) -> Column:
    """Spaces become dashes; names with more than one inner space collapse dash runs.

    A run of n dashes becomes ceil(n/4) dashes: greedy ``-{1,4}`` matching replaces
    each block of up to four dashes by one, which is what two rounds of replacing
    ``--`` by ``-`` do.
    """
    dashed = F.translate(c, " ", "-")
    body = rtrim_spaces(c)
    spaces = F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit("")))
    return F.when(spaces > 1, F.regexp_replace(dashed, r"-{1,4}", "-")).otherwise(dashed)


def strip_prefix_ci(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` written in any letter case."""
    return F.when(F.lower(F.left(c, F.lit(len(prefix)))) == prefix.lower(),
                  F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_all(c: Column, text: str) -> Column:
    return F.replace(c, F.lit(text), F.lit(""))


def null_outside(c: Column, low: Column, high: Column) -> Column:
    """Keep values within [low, high] (both inclusive); NULL otherwise."""
    return F.when(c.between(low, high), c)


def starts_with_ci(c: Column, letter: str) -> Column:
    return F.lower(F.left(c, F.lit(len(letter)))) == letter.lower()


# Country rules of the load as written: first letter of the raw value decides.
COUNTRY_FIRST_LETTER = [("U", "United States"), ("G", "Germany"), ("C", "Canada"),
                        ("F", "France")]

# Corrected country rules: full names and codes after cleaning, compared upper-case.
COUNTRY_NAMES = {"United States": ["US", "USA", "UNITED STATES"],
                 "Germany": ["DE", "GERMANY"], "Canada": ["CANADA"],
                 "France": ["FRANCE"]}


def standardize_country_literal(c: Column) -> Column:
    """First-letter rule on the raw value; else the raw value if its cleaned text is
    longer than 5 characters; else n/a. NULL gives n/a."""
    expr = None
    for letter, name in COUNTRY_FIRST_LETTER:
        cond = starts_with_ci(c, letter)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return (expr.when(F.length(clean_text(c)) > 5, c)
            .otherwise(F.lit(NOT_AVAILABLE)))


def standardize_country(c: Column) -> Column:
    """Corrected rule: look the cleaned, upper-cased value up by name or code;
    otherwise the cleaned value when longer than 5 characters; else n/a."""
    cleaned = clean_text(c)
    return map_codes(F.upper(cleaned), COUNTRY_NAMES,
                     default=F.when(F.length(cleaned) > 5, cleaned)
                     .otherwise(F.lit(NOT_AVAILABLE)))


def standardize_flag_literal(c: Column) -> Column:
    """Yes/No flag as the load writes it: YES or len 3 -> Yes; NO or len 2 -> No.

    len counts a trailing CR, so ``No\\r`` reads as Yes and ``Yes\\r`` as n/a.
    """
    key, n = upper_trim(c), visible_len(c)
    return (F.when((key == "YES") | (n == 3), "Yes")
            .when((key == "NO") | (n == 2), "No")
            .otherwise(F.lit(NOT_AVAILABLE)))


def standardize_flag(c: Column) -> Column:
    """Corrected flag: YES -> Yes, NO -> No after removing CR/LF; else n/a."""
    return map_codes(F.upper(clean_text(c)), {"Yes": ["YES"], "No": ["NO"]})


# Draft decoders: rules that look only at the length of the value (ignoring trailing
# spaces, so a trailing CR counts) and at its first letter. Each rule is
# (lengths, first letter or None, label or None); None as label keeps the raw value.
DRAFT_GENDER_RULES = [((7,), None, "Female"), ((5,), None, "Male")]
DRAFT_COUNTRY_RULES = [((3, 4, 14), "U", "United States"), ((3, 8), "G", "Germany"),
                       ((15,), None, None), ((7,), "C", "Canada"), ((7,), "F", "France"),
                       ((10,), None, None)]
DRAFT_MAINTENANCE_RULES = [((4,), None, "Yes")]


def decode_by_shape(c: Column, rules, default: Column | str | None = NOT_AVAILABLE
                    ) -> Column:
    """Apply ordered (lengths, first letter, label) rules; ``default`` otherwise.

    ``default=None`` passes the raw value through when no rule matches.
    """
    n = visible_len(c)
    expr = None
    for lengths, letter, label in rules:
        cond = n.isin(list(lengths))
        if letter is not None:
            cond = cond & starts_with_ci(c, letter)
        value = c if label is None else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = c if default is None else (
        default if isinstance(default, Column) else F.lit(default))
    return expr.otherwise(fallback)
