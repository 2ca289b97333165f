"""Analysis plans: reading the language model's replies, resolving one plan per request,
and turning a plan into chart statistics and a whole analysis."""
