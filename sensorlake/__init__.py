"""sensorlake: Spark jobs for a phone-and-watch motion feed and a weather-station feed.

The jobs ingest raw sensor text files and station CSV files, publish them as JSON
messages, decode the message topics into typed tables, compute one-minute window
statistics and keep keyed result indexes. Every transform is a DataFrame-to-DataFrame
function built from Spark's own expressions, so one definition serves batch jobs and
Structured Streaming queries alike.
"""

__version__ = "0.1.0"
