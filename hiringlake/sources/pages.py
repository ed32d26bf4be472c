"""Readers for the crawl inputs: the function-group list and saved search pages.

Pages are parsed with ``from_json`` against an explicit nested schema in which
every leaf is text. Spark would render JSON floats through ``double`` (so
``11000000.5`` would read as ``1.10000005E7``); to keep each number's literal
text, number tokens are first turned into JSON strings by a string-aware regex
pass, still inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiringlake.functions.ids import integral_value
from hiringlake.operators.joins import bounded_broadcast
from hiringlake.functions.text import unicode_trim

_S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


LOCATION = _struct("workingLocationId", "cityName")
SKILL = _struct("skillId", "skillName")
BENEFIT = _struct("benefitId", "benefitName", "benefitNameVI", "benefitValue")
INDUSTRY = _struct("industryV3Id", "industryV3Name")
JOB_FUNCTION = _struct("jobFunctionV3Id", "jobFunctionV3Name")

# One element of a search response's data array; every leaf is read as text.
POSTING = T.StructType(
    [T.StructField(n, _S) for n in (
        "jobId", "jobTitle", "jobUrl", "jobDescription", "jobRequirement", "createdOn",
        "approvedOn", "expiredOn", "salaryMax", "salaryMin", "salaryCurrency", "companyId",
        "companyName", "address")]
    + [
        T.StructField("workingLocations", T.ArrayType(LOCATION)),
        T.StructField("skills", T.ArrayType(SKILL)),
        T.StructField("benefits", T.ArrayType(BENEFIT)),
        T.StructField("industriesV3", T.ArrayType(INDUSTRY)),
        T.StructField("jobFunctionsV3", JOB_FUNCTION),
    ]
)
RESPONSE = T.StructType([T.StructField("data", T.ArrayType(POSTING))])

# The same response with each element of data kept as text.
_OUTLINE = T.StructType([T.StructField("data", T.ArrayType(_S))])

# One pass over the body. A JSON string token is matched whole (unrolled and
# possessive, so long texts need no regex stack) and written back unchanged. A
# number with a fraction or exponent is written back wrapped in quotes; the quote
# character comes from group 3, which captures the next '"' ahead in a zero-width
# lookahead, because a replacement cannot insert text conditionally. Outside
# strings, digits only occur in numbers. Integers other than -0 need no rewrite: the
# JSON reader keeps their text as written.
_TOKEN = r'(?=[-0-9"])(?:("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]++[.eE][0-9.eE+-]*+|-0)(?=[^"]*+(")))'


def quote_json_numbers(body: Column) -> Column:
    """Rewrite every JSON number that the reader would alter as a string holding its literal text."""
    # The added quote serves numbers that no string follows, and goes again.
    quoted = F.regexp_replace(F.concat(body, F.lit('"')), _TOKEN, "$1$3$2$3")
    return F.left(quoted, F.length(quoted) - 1)


def _data(body: Column, schema: T.StructType) -> Column:
    """The ``data`` array of a body that is one JSON object and nothing else, else NULL.

    The reader stops after the first value and would miss what follows it, so the body is read as
    the only element of an array.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # A lambda names the parsed values, which are used twice but parsed once.
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0))["data"]))[0]


def data_elements(body: Column) -> Column:
    """The elements of a response's ``data`` as text; NULL when the body is not an object with a data array."""
    return _data(quote_json_numbers(body), _OUTLINE)


def is_data_array(body: Column) -> Column:
    """True when the body is a JSON object whose ``data`` member is an array."""
    return data_elements(body).isNotNull()


# The same rule in SQL over a ``group_feed`` view (DuckDB dialect), used to check the job.
FUNCTION_GROUPS_SQL = r"""
WITH ids AS (
  SELECT element_no,
         attributes.groupJobFunctionName AS group_name,
         regexp_extract(trim(attributes.groupJobFunctionId), '^([+-]?[0-9]+)(\.0*)?$', 1) AS digits
  FROM group_feed
),
usable AS (
  SELECT CAST(digits AS BIGINT) AS group_id, group_name, element_no
  FROM ids
  WHERE digits <> '' AND CAST(digits AS BIGINT) <> 0
)
SELECT group_id, arg_min(group_name, element_no) AS group_name, min(element_no) AS crawl_order
FROM usable
GROUP BY group_id
"""


def read_function_groups(group_feed: DataFrame) -> DataFrame:
    """One row per usable group id of the crawl list: group_id, group_name, crawl_order.

    The id text, trimmed, must be an integer or an integral decimal ('9.0' is 9);
    NULL, empty, zero and other text are skipped. The element with the smallest
    element_no wins for a repeated id; its name is kept as given.
    """
    gid = integral_value(unicode_trim(F.col("attributes.groupJobFunctionId")))
    usable = (
        group_feed.select(
            gid.alias("group_id"),
            F.col("attributes.groupJobFunctionName").alias("group_name"),
            F.col("element_no"),
        )
        .where(F.col("group_id").isNotNull() & (F.col("group_id") != 0))
    )
    return usable.groupBy("group_id").agg(
        F.min_by(F.col("group_name"), F.col("element_no")).alias("group_name"),
        F.min("element_no").alias("crawl_order"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Explode saved responses into posting sightings, one row per data element.

    Keeps load_date, page_seq, group_id and adds hit_pos (0-based) and the parsed
    posting as ``p``. Bodies that are not an object with a data array give no rows; an
    element that is not an object gives a row without fields.
    Repeated page rows are not removed here: every downstream aggregate is
    insensitive to exact copies, so the dedup shuffle is paid only where a query
    returns sightings themselves.
    """
    body = F.col("body")
    # An element that is no posting makes the reader give up the whole page; such a page is read
    # again element by element.
    one_by_one = F.transform(data_elements(body), lambda element: F.from_json(element, POSTING))
    parsed = pages.select(
        "load_date", "page_seq", "group_id",
        F.coalesce(_data(quote_json_numbers(body), RESPONSE), one_by_one).alias("data"),
    )
    # The outer form keeps the optimizer from inferring a size(from_json(...)) filter
    # and pushing it below the repartition, which would parse every body twice.
    exploded = parsed.select(
        "load_date", "page_seq", "group_id",
        F.posexplode_outer("data").alias("hit_pos", "p"),
    )
    return exploded.where(F.col("hit_pos").isNotNull())


def sightings(pages: DataFrame, groups: DataFrame) -> DataFrame:
    """Posting sightings with snake-case columns and the requested group's name.

    The group list is one row per function group; after a size check it is
    broadcast, so the join never shuffles the sightings.
    """
    hits = parse_pages(pages)
    named = hits.join(bounded_broadcast(groups.select("group_id", "group_name")), "group_id", "left")
    p = F.col("p")
    return named.select(
        "load_date", "page_seq", "group_id", "group_name", F.col("hit_pos").cast("int").alias("hit_pos"),
        p["jobId"].alias("job_id"),
        p["jobTitle"].alias("title"),
        p["jobUrl"].alias("job_url"),
        p["jobDescription"].alias("job_description"),
        p["jobRequirement"].alias("job_requirement"),
        p["createdOn"].alias("created_on"),
        p["approvedOn"].alias("approved_on"),
        p["expiredOn"].alias("expired_on"),
        p["salaryMax"].alias("salary_max"),
        p["salaryMin"].alias("salary_min"),
        p["salaryCurrency"].alias("salary_currency"),
        p["companyId"].alias("company_id"),
        p["companyName"].alias("company_name"),
        p["address"].alias("address"),
        p["workingLocations"].alias("working_locations"),
        p["skills"].alias("skills"),
        p["benefits"].alias("benefits"),
        p["industriesV3"].alias("industries"),
        p["jobFunctionsV3"].alias("job_function"),
    )
