"""Survey specification and star-schema types.

The survey specification ties the generic operators to the developer-survey
exports: which export headers feed each canonical field, which fields are
dimensions, and the column limits of the stored star.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical survey fields and the export headers that may carry each one, in
# priority order.  The first header that exists in a table wins, even when its
# value is blank (header names match case-sensitively).
FIELD_HEADERS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("response_id_text", ("ResponseId", "ResponseID")),
    ("country", ("Country",)),
    ("employment", ("Employment",)),
    ("developer_type", ("DevType", "DevTypeName")),
    ("comp_text", ("ConvertedCompYearly", "ConvertedComp")),
    ("years_text", ("YearsCode", "YearsCodePro", "YearsCodeProfessional")),
    ("language_worked_with", ("LanguageHaveWorkedWith", "LanguageWorkedWith")),
    ("language_want_to_work_with", ("LanguageWantToWorkWith",)),
    ("age", ("Age",)),
    ("remote_work", ("RemoteWork",)),
    ("ed_level", ("EdLevel",)),
    ("main_branch", ("MainBranch",)),
)

FIELDS: tuple[str, ...] = tuple(name for name, _ in FIELD_HEADERS)

# Headers searched by value (first non-blank wins) for years of experience.
YEARS_HEADERS: tuple[str, ...] = ("YearsCode", "YearsCodePro", "YearsCodeProfessional")

# Columns that locate a record in the delivered export files.
POSITION = ("source_file", "line_no")
# File order: a later record of the same respondent replaces an earlier one.
FILE_ORDER = ("exported_at", "source_file", "line_no")

# The six text attributes stored on the fact row as cleaned text.
TEXT_ATTRIBUTES = ("language_worked_with", "language_want_to_work_with", "age",
                   "remote_work", "ed_level", "main_branch")

# Dimension name -> (raw field, dimension table, id column, label column, fact column)
DIMENSIONS: dict[str, tuple[str, str, str, str]] = {
    "country": ("country", "country_dim", "country_id", "country"),
    "employment": ("employment", "employment_dim", "employment_id", "employment_type"),
    "developer_type": ("developer_type", "dev_type_dim", "dev_type_id", "developer_type"),
}

# Column limits of the stored star.
LABEL_MAX_CHARS = 255
AGE_MAX_CHARS = 100
TEXT_MAX_CHARS = 255
LONG_TEXT_COLUMNS = ("remote_work", "ed_level", "main_branch")
COMP_INTEGER_DIGITS = 13   # decimal(15,2)
YEARS_INTEGER_DIGITS = 8   # decimal(10,2)

# Minimum sizes that a healthy load is expected to exceed.
MIN_COUNTRIES = 100
MIN_FACTS = 50_000

SALARY_TYPE = T.DecimalType(15, 2)
YEARS_TYPE = T.DecimalType(10, 2)


def _f(name: str, dtype: T.DataType, nullable: bool = True, comment: str | None = None) -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"comment": comment} if comment else None)


COUNTRY_DIM = T.StructType([
    _f("country_id", T.IntegerType(), False),
    _f("country", T.StringType(), False),
])
EMPLOYMENT_DIM = T.StructType([
    _f("employment_id", T.IntegerType(), False),
    _f("employment_type", T.StringType(), False),
])
DEV_TYPE_DIM = T.StructType([
    _f("dev_type_id", T.IntegerType(), False),
    _f("developer_type", T.StringType(), False),
])
RESPONSE_FACTS = T.StructType([
    _f("response_id", T.LongType(), False),
    _f("country_id", T.IntegerType(), False),
    _f("employment_id", T.IntegerType()),
    _f("dev_type_id", T.IntegerType()),
    _f("converted_comp_yearly", SALARY_TYPE, comment="Yearly compensation converted to a common currency"),
    _f("years_of_experience", YEARS_TYPE, comment="Professional coding experience in years"),
    _f("language_worked_with", T.StringType(), comment="Semicolon-delimited technologies/languages worked with"),
    _f("language_want_to_work_with", T.StringType(), comment="Semicolon-delimited technologies/languages desired"),
    _f("age", T.StringType()),
    _f("remote_work", T.StringType()),
    _f("ed_level", T.StringType()),
    _f("main_branch", T.StringType()),
])

TABLE_COMMENTS: dict[str, str] = {
    "country_dim": "Countries that respondents named, each with its key",
    "employment_dim": "Employment answers, not split at ';', each with its key",
    "dev_type_dim": "Developer type answers, not split at ';', each with its key",
    "response_facts": "One row per respondent: the last accepted answers, with the keys of the three dimensions",
}

STAR_SCHEMAS: dict[str, T.StructType] = {
    "country_dim": COUNTRY_DIM,
    "employment_dim": EMPLOYMENT_DIM,
    "dev_type_dim": DEV_TYPE_DIM,
    "response_facts": RESPONSE_FACTS,
}
STAR_TABLES: tuple[str, ...] = tuple(STAR_SCHEMAS)
FACT_COLUMNS: tuple[str, ...] = tuple(RESPONSE_FACTS.fieldNames())

#: The most characters that a text column may hold, where there is a limit.
MAX_CHARS: dict[str, int] = {**{spec[3]: LABEL_MAX_CHARS for spec in DIMENSIONS.values()}, "age": AGE_MAX_CHARS,
                             **dict.fromkeys(LONG_TEXT_COLUMNS, TEXT_MAX_CHARS)}
