SELECT * EXCLUDE (copied) FROM {marked_increments increments=order_increments} WHERE copied
