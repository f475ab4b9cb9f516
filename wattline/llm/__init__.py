"""Jobs that prepare text corpora for language-model training.

Every operator takes a DataFrame and column names and returns a DataFrame;
:mod:`wattline.llm.queries` applies each to a folder of corpus tables.
"""
