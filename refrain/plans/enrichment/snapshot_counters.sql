SELECT * FROM checked_overviews
