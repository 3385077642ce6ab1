"""Default as-of timestamp for time-dependent queries."""

from datetime import UTC, datetime, timedelta

AS_OF = datetime(2024, 2, 1, tzinfo=UTC)
A_WEEK_EARLIER = AS_OF - timedelta(days=7)
