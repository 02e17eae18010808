"""SQL predicates that classify an ingested API response by its HTTP ``status`` column."""

SUCCEEDED = "status = 200"
THROTTLED = "status = 403"
NOT_FOUND = "status = 404"
SERVER_ERROR = "status >= 500"
