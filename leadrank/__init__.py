"""Lead scoring on Spark: from CRM tables to a ranked call list for every broker."""
