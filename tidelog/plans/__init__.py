"""The jobs, composed from the operators. `tidelog.plans.catalog` lists them by name.

A job is a function of a session and a data folder that returns a DataFrame. One that stores
anything also takes `work_dir`, the folder for its logs, tables and state.
"""
