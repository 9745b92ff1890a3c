"""Regional personality profiles from geotagged public posts, as Spark jobs.

The package turns a recorded post feed into a roster of public authors per
region box, joins the roster to recorded timelines and scoring replies, and
averages the selected personality facets into one profile per region.  Every
step is a DataFrame transformation; streaming variants use Structured
Streaming with checkpointed state.
"""

__version__ = "0.2.0"
