"""Trip message streams on Structured Streaming.

The topic is a folder of Parquet files with one row per delivered message
(``seq, message_id, publish_time, value``); a streaming query's checkpoint is
its subscription.  A row whose ``value`` is NULL is a clock tick: it moves
event time forward (closing windows on an idle topic) but is not a message.
"""
