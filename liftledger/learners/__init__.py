"""Regression and classification models that are trained with Spark and scored in the JVM."""
