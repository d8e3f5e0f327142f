"""Operations that prepare text corpora for language-model training.

Each module holds one operation with a general interface over DataFrames;
``queries`` applies them to whole tables.
"""
