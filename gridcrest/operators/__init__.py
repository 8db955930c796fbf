"""DataFrame transformations that process any number of respondents at once.

Raw data can be arbitrarily skewed, so it is always pre-aggregated on a fine-grained key before the shuffle. After that,
each respondent has at most one row per hour or day, so the date range bounds the size of any window or collected list.
"""
