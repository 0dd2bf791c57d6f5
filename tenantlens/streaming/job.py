"""Registry of streaming jobs, keyed by name."""

from tenantlens.streaming.activities import (
    ActivityFeed,
    CapacityLoadFeed,
    OperationTrendFeed,
)
from tenantlens.streaming.operations import OperationFeed
from tenantlens.streaming.scans import InventoryFeed

FEEDS = {
    feed.name: feed
    for feed in (
        ActivityFeed,
        OperationTrendFeed,
        CapacityLoadFeed,
        OperationFeed,
        InventoryFeed,
    )
}
