SELECT Month, Region, Department, RevenueAttainment FROM fact
