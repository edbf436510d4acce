"""Preparation of text corpora for training language models.

Each module holds one operator as functions of DataFrames, and a
``<name>_job(spark, data_dir)`` that applies it to the tables of a folder.
Texts are processed whole, batch by batch, inside Spark tasks; Spark deals
out, groups and joins the results.
"""
