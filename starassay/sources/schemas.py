"""Declared schemas of the input tables and of the JSON documents inside them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starassay.functions.json_text import ANY_JSON

_STRING = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_COMMON_EVENT_FIELDS = {
    "id": _STRING,
    "type": _STRING,
    "actor": _record(id=_LONG, login=_STRING, avatar_url=_STRING),
    "repo": _record(id=_LONG, name=_STRING),
    "org": _record(login=_STRING),
}
ARCHIVE_EVENT = _record(
    **_COMMON_EVENT_FIELDS, payload=_STRING, created_at=_TIMESTAMP_NTZ, day=DateType()
)
ARCHIVE_LINE_DOCUMENT = _record(
    **_COMMON_EVENT_FIELDS, payload=ANY_JSON, created_at=_TIMESTAMP_NTZ
)
PAYLOAD = _record(action=_STRING)
PAYLOAD_AS_JSON = _record(action=ANY_JSON)

STAR_ENTRY = _record(user=_record(login=_STRING), starred_at=_TIMESTAMP_NTZ)
STAR_RECORD = _record(
    target_repo=_STRING, user=_record(login=_STRING), starred_at=_TIMESTAMP_NTZ
)

USER_PROFILE = _record(
    login=_STRING,
    created_at=_TIMESTAMP_NTZ,
    updated_at=_TIMESTAMP_NTZ,
    bio=_STRING,
    blog=_STRING,
    company=_STRING,
    name=_STRING,
    email=_STRING,
    followers=_LONG,
    following=_LONG,
    location=_STRING,
    hireable=_BOOLEAN,
    public_gists=_LONG,
    public_repos=_LONG,
    starred_url=_STRING,
    subscriptions_url=_STRING,
    twitter_username=_STRING,
    url=_STRING,
)

INPUT_TABLES = {
    "archive_events": ARCHIVE_EVENT,
    "archive_lines": _record(line_id=_LONG, file_name=_STRING, line=_STRING),
    "targets": _record(target_repo=_STRING, drill_down=_BOOLEAN),
    "scan_requests": _record(
        request_id=_LONG,
        requested_at=_TIMESTAMP_NTZ,
        target_repo=_STRING,
        start_yymmdd=_STRING,
        end_yymmdd=_STRING,
    ),
    "rule_sets": _record(
        rule_set=_STRING,
        strong_overlap=_DOUBLE,
        weak_overlap=_DOUBLE,
        weak_share=_DOUBLE,
        min_spammy=_LONG,
        spammy_share=_DOUBLE,
        max_rate=_DOUBLE,
        low_dates=_LONG,
        low_repos=_LONG,
        low_orgs=_LONG,
        low_actions=_LONG,
    ),
    "star_records": STAR_RECORD,
    "star_pages": _record(
        response_id=_LONG,
        target_repo=_STRING,
        page_no=_INT,
        fetched_at=_TIMESTAMP_NTZ,
        status=_INT,
        has_next=_BOOLEAN,
        quota_left=_INT,
        body=_STRING,
    ),
    "user_profiles": USER_PROFILE,
    "profile_lookups": _record(
        lookup_id=_LONG,
        login=_STRING,
        fetched_at=_TIMESTAMP_NTZ,
        status=_INT,
        body=_STRING,
    ),
    "reviewed_accounts": _record(
        login=_STRING, is_fake=_BOOLEAN, reviewed_at=_TIMESTAMP_NTZ
    ),
}
