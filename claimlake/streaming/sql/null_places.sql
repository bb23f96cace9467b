SELECT false AS match_each_other
