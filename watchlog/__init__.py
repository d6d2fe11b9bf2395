"""watchlog: Spark jobs over daily video-playback event logs.

The library reads daily folders of tab-separated event files (or a table of
their rows), cleans and types the events, reads each play's selected audio
language out of its property bag, and builds per user-title viewing profiles,
enriched event tables, audits and summaries.  Everything is expressed as
DataFrame and Column operations so that Spark plans and distributes the work.
"""

__version__ = "0.1.0"
