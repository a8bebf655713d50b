"""tallyframe: Spark jobs that turn crawled election-result pages and melted report
tables into a checked relational model (elections, places, precincts, votes,
organizations, parties and candidates).

Every operator is a plain function over DataFrames or Columns, so a job is a
chain of ``DataFrame.transform`` calls that Catalyst plans as a whole.
"""

from tallyframe.profile import CrawlProfile, Profile, load_profile

__all__ = ["CrawlProfile", "Profile", "load_profile"]
