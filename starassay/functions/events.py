"""Event type constants and SQL expressions for the event log."""

# Event types.
STAR = "WatchEvent"
FORK = "ForkEvent"
CONTRIBUTION_TYPES = (
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestEvent",
    "PushEvent",
)

IS_STAR = f"type = '{STAR}'"
IS_FORK = f"type = '{FORK}'"
IS_CONTRIBUTION = f"type IN {CONTRIBUTION_TYPES}"

# The platform marks bots with this case-sensitive suffix. Null logins are also filtered out.
IS_NOT_BOT = "NOT endswith(actor, '[bot]')"

# Personal repositories have a null organisation and are grouped under one default value.
ORG_OR_DEFAULT = "coalesce(org, 'no org')"
