"""strider: activity rankings and movement alerts from message-log exports, on Spark."""
